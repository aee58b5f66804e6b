"""End-to-end jobs: every stage table equals its query, a rerun leaves earlier
readers alone, and a bad input or a failure part way leaves the earlier
results in place."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.plans import halfyear as H
from sellerscope.plans import jobs, periods
from sellerscope.plans import quarter as Q
from sellerscope.sources import tables
from sellerscope.sources.tables import Publisher, SchemaMismatch, published, published_together, read_input, superseded


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("run,module,names", [
    (jobs.run_halfyear_job, H, jobs.HALF_YEAR_TABLES),
    (jobs.run_quarter_job, Q, jobs.QUARTER_TABLES),
], ids=["halfyear", "quarter"])
def test_job_writes_every_stage(spark, root, scratch_dir, run, module, names):
    data, out = os.path.join(root, "odd"), os.path.join(scratch_dir, "out")
    run(spark, data, out)
    before = {n: published(spark, f"{out}/{n}") for n in names}
    run(spark, data, out)
    for n in names:
        want = rows(getattr(module, n)(spark, data))
        assert rows(before[n]) == want and rows(published(spark, f"{out}/{n}")) == want


@pytest.mark.parametrize("bad", ["type", "part"])
def test_bad_input_fails_before_writing(spark, root, scratch_dir, bad):
    src, data, out = os.path.join(root, "sf0.001"), os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    for name in ("seller_daily", "chargebacks"):
        read_input(spark, src, name).write.parquet(os.path.join(data, f"{name}.parquet"))
    pay = read_input(spark, src, "payments")
    if bad == "type":
        pay = pay.withColumn("is_gpv", F.col("is_gpv").cast("string"))
    else:  # one of several part files lacks a column
        read_input(spark, src, "chargebacks").limit(5).drop("loss_cents").coalesce(1).write.mode("append").parquet(
            os.path.join(data, "chargebacks.parquet"))
    pay.write.parquet(os.path.join(data, "payments.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.run_halfyear_job(spark, data, out)
    assert not os.path.exists(out)


def test_a_failed_run_leaves_earlier_results(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    first = Publisher(spark)
    first.write(target, spark.range(3))
    first.publish()
    Publisher(spark).write(target, spark.range(5))  # and then the run ends
    assert published(spark, target).count() == 3


def publish(spark, rows: int, targets: list[str]) -> None:
    run = Publisher(spark)
    for t in targets:
        run.write(t, spark.range(rows))
    run.publish()


def test_tables_of_a_run_are_switched_together(spark, scratch_dir, monkeypatch):
    targets = [f"{scratch_dir}/{n}" for n in "abc"]
    publish(spark, 3, targets)

    def fail_at_the_last(spark, path, text, write=tables._write_text):
        if path.startswith(targets[2]):
            raise OSError("no more disk")
        write(spark, path, text)

    with monkeypatch.context() as m, pytest.raises(OSError, match="disk"):
        m.setattr(tables, "_write_text", fail_at_the_last)
        publish(spark, 5, targets)
    assert [published(spark, t).count() for t in targets] == [3, 3, 3]
    publish(spark, 7, targets[:2])
    assert [published(spark, t).count() for t in targets] == [7, 7, 3]
    assert [t.count() for t in published_together(spark, targets).values()] == [3, 3, 3]


def test_old_versions_are_listed_once_their_time_is_over(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    for n in range(10):
        publish(spark, n, [target])
    Publisher(spark).write(target, spark.range(99))  # a run under way
    assert superseded(spark, target) == []
    old = superseded(spark, target, days=0)
    assert sorted(spark.read.parquet(v).count() for v in old) == list(range(9))


def test_views_are_switched_together(spark):
    names = ["switched_a", "switched_b"]
    publish(spark, 3, names)
    before = spark.table("switched_b_versions").where(f"_version = '{dict(map(tuple, spark.table('switched_a_current').collect()))['switched_b']}'")
    publish(spark, 5, names)
    publish(spark, 2, names[:1])
    assert [spark.table(n).count() for n in names] == [2, 5] and before.count() == 3
    assert spark.table("switched_a").columns == ["id"]


def test_half_years_as_periods_equal_the_half_year_trend(spark, root):
    data = os.path.join(root, "odd")
    inputs = [read_input(spark, data, n) for n in ("payments", "seller_daily", "chargebacks")]
    halves = [C.ScaledPeriod(p.label, p.start, p.end, 2) for p in C.HALF_YEAR.batches]
    found = periods.build_period_trend(*inputs, halves)
    assert rows(found) == rows(H.hy_trend(spark, data).select(*found.columns))


def test_overlapping_periods_from_and_to_catalog_tables(spark, root):
    data, names = os.path.join(root, "odd"), ("payments", "seller_daily", "chargebacks")
    for n in names:
        read_input(spark, data, n).createOrReplaceTempView(f"raw_{n}")
    chosen = [C.ScaledPeriod("year", dt.date(2020, 1, 1), dt.date(2020, 12, 31), 1), C.ScaledPeriod("spring", dt.date(2020, 3, 1), dt.date(2020, 5, 31), 4)]
    outputs = {n: f"period_{n}" for n in ("trend", "api_share_report", "band_report")}
    for _ in range(2):
        trend = periods.run_period_job(spark, {n: f"raw_{n}" for n in names}, outputs, chosen)
    assert rows(spark.table("period_trend")) == rows(trend)
    found = {(r["batch"], r["unit_token"]): r for r in trend.collect()}
    assert {b for b, _ in found} == {"year", "spring"}
    assert all(("year", t) in found for b, t in found)
    totals = spark.table("period_band_report").groupBy("batch").agg(F.sum("seller_cnt")).collect()
    assert dict(map(tuple, totals)) == Counter(b for b, t in found if t is not None)
