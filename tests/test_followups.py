"""Flags and losses that arrive in steps, against SQL over all rows at once."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from sellerscope.sources.schemas import INPUTS
from sellerscope.streaming import followups
from tests.compare import assert_same, duck_connection


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_flags_followed_by_losses_match_sql(spark, root, scratch_dir, tables):
    data_dir = os.path.join(root, tables)
    assert_same(followups.flag_losses(spark, data_dir, scratch_dir), duck_connection(data_dir), followups.FLAG_LOSS_STREAM_SQL)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_losses_that_come_in_later_runs(spark, scratch_dir, zone):
    """Ninety days to the millisecond, over a change of clocks; each flag is reported once."""
    flagged, place, out = dt.datetime(2021, 2, 1, 12), f"{scratch_dir}/in", f"{scratch_dir}/out"
    millis = int((flagged - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))

    def arrive(name, *rows):
        spark.createDataFrame(list(rows), INPUTS[name]).coalesce(1).write.mode("append").parquet(f"{place}/{name}.parquet")

    def dispute(key, seller, after, loss=5):
        return key, None, seller, flagged, flagged + after, None, 10, loss

    def run():
        return sorted(r["rule_result_id"] for r in followups.flag_losses(spark, place, out).collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days, instant = dt.timedelta(days=90), dt.timedelta(milliseconds=1)
        arrive("rule_results", *[(i, s, "R", "FLAG", millis) for i, s in enumerate("ABCDE")], (7, "A", "R", "PASS", millis), (8, None, "R", "FLAG", millis))
        arrive("chargebacks", dispute(1, "A", instant), dispute(2, "B", 0 * instant), dispute(3, "E", instant, 0))
        assert run() == [0]
        arrive("chargebacks", dispute(4, "C", days), dispute(5, "D", days + instant), dispute(6, "A", days))
        assert run() == [0, 2]
        assert run() == [0, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_flags_are_compared_only_with_losses_of_near_days(spark):
    """Flags and losses of one made-up seller over three years, around the edges of spans of 90 days."""
    rng, hour = random.Random(2), 3_600_000
    edge = 200 * followups.DAYS * 24 * hour
    flags = [edge + rng.randrange(-1, 13) * 90 * 24 * hour + rng.choice([-1, 0, 1, 40 * 24 * hour]) for _ in range(60)]
    losses = [edge + k * 90 * 24 * hour + rng.choice([-1, 0, 1, 70 * 24 * hour]) for k in (0, 1, 3, 4, 8, 12)]
    at = lambda millis: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
    results = spark.createDataFrame([(i, "A", "R", "FLAG", t) for i, t in enumerate(flags)], INPUTS["rule_results"])
    disputes = spark.createDataFrame([(i, None, "A", at(t), at(t), None, 10, 5) for i, t in enumerate(losses)], INPUTS["chargebacks"])
    found = followups.followed_flags(results, disputes)
    want = [i for i, t in enumerate(flags) if any(t < x <= t + 90 * 24 * hour for x in losses)]
    assert sorted(r["rule_result_id"] for r in found.collect()) == want and 0 < len(want) < len(flags)
    keys = next(line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "LeftSemi" in line)
    assert "span#" in keys and "loss_span#" in keys
