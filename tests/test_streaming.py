"""Maintained tables: fed in several files, stopped after the first ones and
restarted with the rest, each must equal its full recomputation, also when
rows come late or are sent again."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sellerscope.sources.schemas import INPUTS
from sellerscope.sources.tables import read_input
from sellerscope.streaming import bursts, bursts_sql
from sellerscope.streaming import jobs as J
from sellerscope.streaming import jobs_sql as S
from sellerscope.streaming.store import PartitionVersions
from tests.compare import assert_same, duck_connection

CASES = [
    (J.cohort_membership, S.STREAM_COHORT_MEMBERSHIP_SQL, "payments"),
    (J.seller_daily_totals, S.STREAM_SELLER_DAILY_TOTALS_SQL, "payments"),
    (J.weekly_rule_sellers, S.STREAM_WEEKLY_RULE_SELLERS_SQL, "rule_results"),
    (J.chargeback_totals, S.STREAM_CHARGEBACK_TOTALS_SQL, "chargebacks"),
    (J.payments_table, S.PAYMENTS_INGEST_SQL, "payments"),
    (J.latest_ratings, S.LATEST_RATING_UPSERT_SQL, "risk_reviews"),
    (J.latest_exposure, S.EXPOSURE_LATEST_UPSERT_SQL, "exposure_snapshots"),
    (J.period_sums_incremental, S.INCREMENTAL_PERIOD_SUMS_SQL, "seller_daily"),
    (bursts.flag_bursts, bursts_sql.RULE_FLAG_BURSTS_SQL, "rule_results"),
]


@pytest.mark.parametrize("fn,sql,name", CASES, ids=[c[0].__name__ for c in CASES])
def test_any_split_and_a_restart(spark, root, scratch_dir, fn, sql, name):
    src, data, out = os.path.join(root, "odd"), os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    path = os.path.join(data, f"{name}.parquet")
    rows = read_input(spark, src, name).withColumn("__b", F.monotonically_increasing_id() % 4)
    rows.where("__b < 2").drop("__b").repartition(2).write.parquet(path)
    fn(spark, data, out, max_files_per_trigger=1)
    rows.where("__b >= 2").drop("__b").repartition(2).write.mode("append").parquet(path)
    result = fn(spark, data, out, max_files_per_trigger=1)
    assert_same(result, duck_connection(src), sql)
    versions = [len([d for d in dirs if d.startswith("__load=")]) for at, dirs, _ in os.walk(out) if "seen" not in at and "pieces" not in at]
    assert max(versions) <= 4  # at most two of each run


class Loads:
    """Feeds one input file after the other to a job."""

    def __init__(self, spark, folder, name, job):
        self.spark, self.name, self.job = spark, name, job
        self.data, self.out = os.path.join(folder, "in"), os.path.join(folder, "out")

    def __call__(self, *rows):
        df = self.spark.createDataFrame([tuple(r) for r in rows], INPUTS[self.name])
        df.coalesce(1).write.mode("append").parquet(os.path.join(self.data, f"{self.name}.parquet"))
        return sorted(map(tuple, self.job(self.spark, self.data, self.out).collect()), key=str)


def test_late_rows_are_added_and_sent_ones_are_not(spark, scratch_dir):
    load = Loads(spark, scratch_dir, "seller_daily", J.period_sums_incremental)
    d = [dt.date(2020, 3, i) for i in range(1, 4)]
    first = [("A", d[0], 100 * i, 1) for i in range(6)] + [("B", d[1], None, 1)]
    totals = lambda df: [(r[0], r[1], None if r[2] is None else int(100 * r[2]), r[3]) for r in df]
    assert totals(load(*first)) == [("A", "2020H1", 1500, 6), ("B", "2020H1", None, 1)]
    assert totals(load(*first)) == [("A", "2020H1", 1500, 6), ("B", "2020H1", None, 1)]  # the load again
    late = ("A", d[0], 7, 1)
    assert totals(load(late)) == [("A", "2020H1", 1507, 7), ("B", "2020H1", None, 1)]
    again = [*first[:6], late]  # the whole day again, with a new one
    assert totals(load(*again, ("A", d[2], 3, 1))) == [("A", "2020H1", 1510, 8), ("B", "2020H1", None, 1)]


def test_exposure_sent_again_counts_once(spark, scratch_dir):
    load = Loads(spark, scratch_dir, "exposure_snapshots", J.latest_exposure)
    week = dt.date(2021, 3, 29)
    rows = [("A", week, None), ("A", week, None), ("B", week, None)]
    want = [("A", week, None, 2), ("B", week, None, 1)]
    assert load(*rows) == want
    assert load(*rows) == want
    assert load(("A", week - dt.timedelta(days=7), None)) == want


def test_a_payment_with_a_new_date_replaces_the_old_one(spark, scratch_dir):
    load = Loads(spark, scratch_dir, "payments", J.payments_table)
    pay = lambda i, day: (i, "A", dt.datetime(2021, 1, 1), day, "USD", 1, "API", 5)
    load(pay(1, dt.date(2021, 1, 1)), pay(2, dt.date(2021, 1, 1)), pay(2, dt.date(2021, 1, 1)))
    found = load(pay(1, dt.date(2021, 2, 5)))
    assert [(r[0], r[3]) for r in found] == [(1, dt.date(2021, 2, 5)), (2, dt.date(2021, 1, 1))]


def test_a_review_that_is_updated_keeps_its_latest_rating(spark, scratch_dir):
    load = Loads(spark, scratch_dir, "risk_reviews", J.latest_ratings)
    review = lambda day, rating: (1, "A", dt.datetime(2021, 1, 1), dt.datetime(2021, 1, day), rating, "OPEN")
    load(review(2, "LOW"))
    assert [r[3:] for r in load(review(3, "HIGH"))] == [("HIGH", 4)]
    assert [r[3:] for r in load(review(2, "LOW"))] == [("HIGH", 4)]


def test_versions_of_earlier_runs_are_listed(spark, scratch_dir):
    """Each load is a run with a table object of its own, as after a restart."""
    table = lambda: PartitionVersions(f"{scratch_dir}/table", "id long", F.lit("all"))
    for load in range(5):
        table().merge(spark.range(load, load + 1), load, lambda old, new: old.unionByName(new))
    assert [v.rsplit("=", 1)[1] for v in table().superseded(spark)] == ["0", "1", "2"]
    assert table().read(spark).count() == 5


def test_a_late_flag_joins_two_bursts(spark, scratch_dir):
    load = Loads(spark, scratch_dir, "rule_results", bursts.flag_bursts)
    hour = 3_600_000
    flag = lambda i, hours, rule="R": (i, "A", rule, "FLAG", 1_600_000_000_000 + hours * hour)
    sizes = lambda found: [r[3:] for r in found]
    assert sizes(load(flag(1, 0), flag(2, 30, "S"), flag(3, 54))) == [(1, 1), (1, 1), (1, 1)]  # exactly a day is too far
    assert sizes(load(flag(4, 15))) == [(3, 2), (1, 1)]


def test_streams_start_without_rows_that_count(spark, scratch_dir):
    load = Loads(spark, scratch_dir, "payments", J.seller_daily_totals)
    assert load((1, None, dt.datetime(2021, 1, 1), dt.date(2021, 1, 1), "USD", 0, "API", 5)) == []


def test_payments_are_merged_without_a_shuffle_for_copies(spark, root, scratch_dir, monkeypatch):
    """The merge itself keeps one row per id, so a load goes into it as it was read."""
    merge, plans = PartitionVersions.merge, []

    def watched(table, new, load, combine):
        plans.append(new._jdf.queryExecution().executedPlan().toString())
        merge(table, new, load, combine)

    monkeypatch.setattr(PartitionVersions, "merge", watched)
    found = J.payments_table(spark, os.path.join(root, "sf0.001"), scratch_dir)
    assert found.count() == found.select("payment_id").distinct().count() > 0
    assert plans and not any("Exchange" in p for p in plans)
