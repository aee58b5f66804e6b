"""Queries whose results are estimates, samples or iterative solutions,
checked against exact or brute-force computations on the same tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from sellerscope.plans import analytics as A
from sellerscope.plans import analytics_sql as S
from sellerscope.plans import halfyear as H
from sellerscope.plans import quarter as Q
from sellerscope.plans import ratings as R
from tests.compare import duck_connection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(root, request):
    return os.path.join(root, request.param)


def test_approx_seller_counts_within_five_percent(spark, data_dir):
    exact = {(r[0], r[1]): r for r in Q.qtr_risk_rate_report(spark, data_dir).collect()}
    est = {(r[0], r[1]): r for r in Q.approx_band_seller_counts(spark, data_dir).collect()}
    assert exact.keys() == est.keys()
    for k, e in exact.items():
        a = est[k]
        assert a[2:6] == e[2:6]
        assert abs(a["seller_cnt_est"] - e["seller_cnt"]) <= 0.05 * e["seller_cnt"]
        for c in ("cb_rate", "loss_rate"):
            assert (a[c] is None) == (e[c] is None)
            if e[c] is not None:
                assert math.isclose(a[c], e[c], rel_tol=1e-9, abs_tol=1e-12)


def test_approx_weekly_rule_sellers_within_five_percent(spark, data_dir):
    exact = dict(Q.qtr_rule_volume_report(spark, data_dir).collect())
    est = dict(Q.approx_weekly_rule_sellers(spark, data_dir).collect())
    assert exact.keys() == est.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    trend = H.hy_trend(spark, data_dir).where("unit_token IS NOT NULL AND gpv_dllr IS NOT NULL")
    values = {}
    for b, v in trend.select("batch", "gpv_dllr").collect():
        values.setdefault(b, []).append(v)
    got = {r["batch"]: r for r in A.gpv_quantiles_by_batch(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for b, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[b]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            x = got[b][col]
            lo = vs.index(x) + 1
            hi = n - vs[::-1].index(x)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, data_dir):
    con = duck_connection(data_dir)
    total = con.execute("SELECT count(*) FROM payments").fetchone()[0]
    shares = {t: n / total for t, n in con.execute("SELECT unit_token, count(*) FROM payments GROUP BY 1").fetchall()}
    got = dict(A.payment_heavy_hitters(spark, data_dir).collect())
    for t, s in shares.items():
        if s >= 0.01:
            assert t in got and abs(got[t] - s) <= 0.001
    assert all(shares[t] >= 0.009 for t in got)


def test_stratified_sample_is_reproducible_and_balanced(spark, data_dir):
    trend = H.hy_trend(spark, data_dir)
    a = sorted(map(tuple, A.seller_stratified_sample(spark, data_dir).collect()), key=str)
    b = sorted(map(tuple, A.seller_stratified_sample(spark, data_dir).collect()), key=str)
    assert a == b
    full = {(r["batch"], r["unit_token"]): r for r in trend.collect()}
    strata = {}
    for r in full.values():
        strata.setdefault((r["batch"], r["annualized_gpv_band"]), [0, 0])[0] += 1
    for r in a:
        key = (r[0], r[1])
        src = full[key]
        assert (src["gpv_dllr"], src["annualized_gpv_band"], src["cb_dllr"], src["loss_dllr"],
                src["api_gt_50_flag"]) == r[2:7]
        assert r[7] == 10.0
        strata[(r[0], r[3])][1] += 1
    for n, kept in strata.values():
        assert abs(kept - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_steady_state_solves_the_chain(spark, data_dir):
    con = duck_connection(data_dir)
    c = np.zeros((5, 5))
    for f, t, k in con.execute(S.RATING_TRANSITION_COUNTS_SQL).fetchall():
        if f is not None and t is not None:
            c[f - 1, t - 1] += k
    out = c.sum(axis=1)
    p = np.where(out[:, None] > 0, c / np.maximum(out[:, None], 1), np.eye(5))
    got = sorted(R.rating_steady_state(spark, data_dir).collect())
    s = np.array([r["share"] for r in got])
    assert [r["sqrr"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["transition_cnt"] for r in got] == out.astype(int).tolist()
    assert abs(s.sum() - 1) < 1e-9 and (s >= 0).all()
    assert np.allclose(s @ p, s, rtol=1e-6, atol=1e-9)
