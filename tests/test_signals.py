"""Anomaly scores and volume forecasts checked against brute-force versions
that walk every seller's calendar weeks or quarters one by one in pandas."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from sellerscope.plans import signals as S
from sellerscope.plans import signals_sql as SQ
from sellerscope.sources.tables import read_input
from tests.compare import assert_same, duck_connection


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(root, request):
    return os.path.join(root, request.param)


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def _brute_anomaly(chargebacks: pd.DataFrame, rules: pd.DataFrame, daily: pd.DataFrame) -> dict:
    acts: dict[tuple, dict] = {}

    def add(token, week, key, value):
        if token is None or (isinstance(token, float) and math.isnan(token)):
            return
        row = acts.setdefault((token, week), {"cb": 0, "flag": 0})
        row[key] += value

    cb = chargebacks.drop_duplicates("chargeback_id")
    for token, t in zip(cb["user_token"], cb["chargeback_created_at"]):
        add(token, _monday(pd.Timestamp(t).date()), "cb", 1)
    for token, outcome, ms in zip(rules["user_token"], rules["rule_outcome"], rules["created_at_millis"]):
        if outcome == "FLAG" and not pd.isna(ms):
            day = dt.date(1970, 1, 1) + dt.timedelta(days=int(ms) // 86400000)
            add(token, _monday(day), "flag", 1)
    for token, d in zip(daily["user_token"], daily["payment_trx_recognized_date"]):
        add(token, _monday(pd.Timestamp(d).date()), "cb", 0)

    by_seller: dict[str, dict] = {}
    for (token, week), v in acts.items():
        by_seller.setdefault(token, {})[week] = v
    out = {}
    for token, weeks in by_seller.items():
        first = min(weeks)
        for week, v in weeks.items():
            n = (week - first).days // 7
            scores = {}
            for key in ("cb", "flag"):
                hist = [weeks.get(first + dt.timedelta(weeks=i), {}).get(key, 0) for i in range(n)]
                if n >= S.MIN_HISTORY_WEEKS:
                    mean = float(np.mean(hist))
                    sd = max(float(np.std(hist)), S.MIN_COUNT_SPREAD)
                    scores[key] = (v[key] - mean) / sd
                else:
                    scores[key] = None
            out[(token, week)] = (n, v["cb"], v["flag"], scores["cb"], scores["flag"])
    return out


def test_anomaly_scores_match_brute_force(spark, data_dir):
    got = S.chargeback_anomaly_scores(spark, data_dir).collect()
    frames = {n: read_input(spark, data_dir, n).toPandas() for n in ("chargebacks", "rule_results", "seller_daily")}
    want = _brute_anomaly(frames["chargebacks"], frames["rule_results"], frames["seller_daily"])
    assert len(got) == len(want)
    for r in got:
        n, cb, flag, cb_score, flag_score = want[(r["user_token"], r["week_start"])]
        assert (r["history_weeks"], r["chargeback_cnt"], r["flag_cnt"]) == (n, cb, flag)
        for g, w in ((r["chargeback_score"], cb_score), (r["flag_score"], flag_score)):
            assert (g is None) == (w is None)
            if w is not None:
                assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)
        if cb_score is not None:
            assert r["is_anomaly"] == (max(cb_score, flag_score) >= S.ANOMALY_SCORE)


def test_anomaly_scores_match_sql(spark, data_dir):
    assert_same(S.chargeback_anomaly_scores(spark, data_dir), duck_connection(data_dir),
                SQ.CHARGEBACK_ANOMALY_SCORES_SQL)


def test_anomaly_scores_on_built_rows(spark):
    # Made-up seller activity: three quiet weeks of volume, then a burst of
    # chargebacks, a repeated chargeback row and a NULL seller.
    daily = spark.createDataFrame(
        [("s1", dt.date(2020, 1, 6) + dt.timedelta(weeks=i), 1000, 1) for i in range(6)]
        + [(None, dt.date(2020, 1, 6), 5, 1)],
        "user_token string, payment_trx_recognized_date date, gpv_payment_amount_base_unit_usd long, gpv_payment_cnt long")
    t = dt.datetime(2020, 2, 12, 10)
    cbs = spark.createDataFrame(
        [(i, i, "s1", t, t, "fraud", 500, 0) for i in range(5)] + [(0, 0, "s1", t, t, "fraud", 500, 0)],
        "chargeback_id long, payment_id long, user_token string, payment_created_at timestamp_ntz, "
        "chargeback_created_at timestamp_ntz, reason_code string, chargeback_cents long, loss_cents long")
    rules = spark.createDataFrame([], "rule_result_id long, user_token string, rule_name string, "
                                      "rule_outcome string, created_at_millis long")
    rows = {r["week_start"]: r for r in S.build_chargeback_anomaly_scores(cbs, rules, daily).collect()}
    burst = rows[dt.date(2020, 2, 10)]
    assert burst["history_weeks"] == 5 and burst["chargeback_cnt"] == 5
    assert burst["chargeback_dllr"] == 25.0
    assert burst["chargeback_score"] == 5.0 and burst["is_anomaly"]
    assert rows[dt.date(2020, 1, 6)]["anomaly_score"] is None


def test_forecast_beats_repeating_the_last_quarter(spark, root):
    data = os.path.join(root, "sf0.1")
    pay, daily = read_input(spark, data, "payments"), read_input(spark, data, "seller_daily")
    last = S.last_complete_quarter(daily)
    truth = {r["user_token"]: r["last_quarter_gpv_dllr"] for r in S.build_gpv_forecast_next_quarter(pay, daily, last).collect()}
    rows = S.build_gpv_forecast_next_quarter(pay, daily, last - 1).where("history_quarters > 0").collect()
    error = lambda column: sum(abs(r[column] - (truth[r["user_token"]] or 0)) for r in rows)
    assert error("forecast_gpv_dllr") < 0.97 * error("last_quarter_gpv_dllr")


def test_forecast_on_built_rows(spark):
    # Made-up daily volume of a seller with a quiet quarter, of one that isn't an API seller, and an API seller without any.
    rows = [("a", dt.date(2020, 2, 1), 10000), ("a", dt.date(2020, 5, 1), 20000),
            ("a", dt.date(2020, 11, 1), 40000), ("a", dt.date(2020, 12, 31), None),
            ("b", dt.date(2020, 2, 1), 99999)]
    daily = spark.createDataFrame([r + (1,) for r in rows],
                                  "user_token string, payment_trx_recognized_date date, "
                                  "gpv_payment_amount_base_unit_usd long, gpv_payment_cnt long")
    pay = spark.createDataFrame(
        [(i, t, dt.datetime(2020, 2, 1), dt.date(2020, 2, 1), "USD", 1, "Payments API", 100) for i, t in enumerate("ac")],
        "payment_id long, unit_token string, payment_created_at timestamp_ntz, payment_trx_recognized_date date, "
        "currency_code string, is_gpv int, product_name string, amount_base_unit_usd long")
    a, c = S.build_gpv_forecast_next_quarter(pay, daily).orderBy("user_token").collect()
    assert (a["last_quarter"], a["forecast_quarter"], a["history_quarters"]) == ("2020Q4", "2021Q1", 4)
    assert a["forecast_gpv_dllr"] == round((400 + 0.09 * 200 + 0.027 * 100) / (1 + 0.3 + 0.09 + 0.027), 2)
    assert a["current_band"] == "0.<100k"
    assert (c["history_quarters"], c["forecast_gpv_dllr"], c["forecast_band"]) == (0, None, None)
