"""Bounds of rates against drawing sellers anew, one by one."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from sellerscope.plans.halfyear import hy_trend
from sellerscope.plans.intervals import build_rate_intervals


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_bounds_hold_what_redraws_give(spark, root, tables):
    trend = hy_trend(spark, os.path.join(root, tables)).where("gpv_dllr > 0").persist()
    groups = defaultdict(list)
    for r in trend.collect():
        groups[r["batch"], r["annualized_gpv_band"]].append([float(r[f"{m}_dllr"] or 0) for m in ("gpv", "cb", "loss")])
    found = build_rate_intervals(trend).collect()
    assert sorted((r["batch"], r["annualized_gpv_band"]) for r in found) == sorted(groups)
    random = np.random.default_rng(1)
    for r in found:
        sellers = np.array(groups[r["batch"], r["annualized_gpv_band"]])
        gpv, *measures = sellers.sum(0)
        assert r["seller_cnt"] == len(sellers)
        assert [r["cb_rate"], r["loss_rate"]] == pytest.approx([m / gpv * 10000 for m in measures])
        if len(sellers) < 20:
            assert [r[c] for c in ("cb_low", "cb_high", "loss_low", "loss_high")] == [None] * 4
            continue
        drawn = random.multinomial(len(sellers), np.full(len(sellers), 1 / len(sellers)), 20_000) @ sellers
        for name, i in (("cb", 1), ("loss", 2)):
            rates, low, high = drawn[:, i] / drawn[:, 0] * 10000, r[f"{name}_low"], r[f"{name}_high"]
            close = 1e-9 * max(1, high)
            assert (rates < low - close).mean() <= 0.04 and (rates <= low + close).mean() >= 0.01, (r, name)
            assert (rates > high + close).mean() <= 0.04 and (rates >= high - close).mean() >= 0.01, (r, name)


def test_the_same_rows_give_the_same_bounds(spark, root):
    trend = hy_trend(spark, os.path.join(root, "sf0.01")).persist()
    one, other = (sorted(map(str, build_rate_intervals(trend.repartition(n)).collect())) for n in (1, 7))
    assert one == other
    assert build_rate_intervals(trend.limit(0)).count() == 0
