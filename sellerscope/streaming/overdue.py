"""Exposed sellers that have gone a year without a credit risk decision."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.session import job_dir
from sellerscope.streaming.jobs import run_available, stream_input
from sellerscope.streaming.store import PartitionVersions, month_part

#: Days without a decision after which a seller is reported.
OVERDUE_DAYS = 365


def alerts_of(exposed: DataFrame, decided: DataFrame, days: int = OVERDUE_DAYS) -> DataFrame:
    """The alerts that follow from all exposed dates and decision dates.

    Waiting starts with a decision, or with the first exposure if that comes before any
    decision, and ends when the next waiting starts. Each waiting gives at most one alert, on
    the first exposed date that is ``days`` days after its start. A seller has at most two rows for each calendar day here.
    """
    by_day = Window.partitionBy("user_token").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = exposed.withColumn("decision", F.lit(None).cast("date")).unionByName(
        decided.select("user_token", "day", F.col("day").alias("decision")), allowMissingColumns=True)
    since = F.coalesce(F.max("decision").over(by_day), F.min(F.when(F.col("presale_dllr").isNotNull(), F.col("day"))).over(by_day))
    waiting = events.select("*", since.alias("since"), F.max("decision").over(by_day).alias("last_decision_date"))
    late = waiting.where(F.col("presale_dllr").isNotNull() & (F.datediff("day", "since") >= days))
    return late.groupBy("user_token", "since").agg(F.min(F.struct("day", "last_decision_date", "presale_dllr")).alias("x")).select(
        "user_token", F.col("x.day").alias("alert_date"), "x.last_decision_date", "x.presale_dllr")


def overdue_alerts(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the snapshots and decisions that have arrived since the last run and return all alerts.

    Kept are the greatest exposure of each seller and date and the dates of decisions, so
    rows may come late, twice or in any order. Alerts that no earlier run has sent are added to the
    table ``sent`` in ``out_dir``, from which reviewers are told; there each stands once, also after a restart.
    A decision that arrives late can take an alert out of the result, but not out of ``sent``.
    """
    exposed = PartitionVersions(os.path.join(out_dir, "exposed"), "user_token string, day date, presale_dllr decimal(20,2)", month_part("day"))
    decided = PartitionVersions(os.path.join(out_dir, "decided"), "user_token string, day date", month_part("day"))

    def greatest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_token", "day").agg(F.max("presale_dllr").alias("presale_dllr"))

    def add_snapshots(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("non_delivery_exposure > 0").select("user_token", F.col("cohort_date").alias("day"), F.col("non_delivery_exposure").alias("presale_dllr"))
        exposed.merge(greatest(rows), batch_id, lambda old, new: greatest(old.unionByName(new)))

    def add_decisions(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_token", F.to_date("decided_at").alias("day")).dropna().distinct()
        decided.merge(rows, batch_id, lambda old, new: old.unionByName(new).distinct())

    for name, add in (("exposure_snapshots", add_snapshots), ("rating_decisions", add_decisions)):
        run_available(stream_input(spark, data_dir, name, max_files_per_trigger), add, os.path.join(out_dir, name))
    alerts = alerts_of(exposed.read(spark), decided.read(spark))
    sent = sent_alerts(out_dir)
    sent.write(alerts.join(sent.read(spark).select("user_token", "alert_date"), ["user_token", "alert_date"], "left_anti"), time.time_ns())
    return alerts


def sent_alerts(out_dir: str) -> PartitionVersions:
    """The alerts that runs with this ``out_dir`` have sent."""
    schema = "user_token string, alert_date date, last_decision_date date, presale_dllr decimal(20,2)"
    return PartitionVersions(os.path.join(out_dir, "sent"), schema, month_part("alert_date"), append=True)


def review_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdue_alerts(spark, data_dir, job_dir(spark, "review_overdue_alerts", data_dir))


REVIEW_OVERDUE_ALERTS_SQL = """
WITH exposed AS (
    SELECT user_token, cohort_date AS day, max(non_delivery_exposure) AS presale_dllr
    FROM exposure_snapshots GROUP BY ALL HAVING max(non_delivery_exposure) > 0),
decided AS (SELECT DISTINCT user_token, CAST(decided_at AS DATE) AS day FROM rating_decisions),
first_exposed AS (SELECT user_token, min(day) AS day FROM exposed GROUP BY ALL),
starts AS (
    SELECT user_token, day, day AS last_decision_date FROM decided
    UNION ALL
    SELECT user_token, day, NULL FROM first_exposed f
    WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.user_token = f.user_token AND d.day <= f.day)),
waits AS (SELECT *, lead(day) OVER (PARTITION BY user_token ORDER BY day) AS until FROM starts),
alerts AS (
    SELECT w.user_token, min(e.day) AS alert_date, w.last_decision_date
    FROM waits w JOIN exposed e ON e.user_token = w.user_token AND e.day >= w.day + 365 AND (w.until IS NULL OR e.day < w.until)
    GROUP BY w.user_token, w.day, w.last_decision_date)
SELECT a.user_token, a.alert_date, a.last_decision_date, e.presale_dllr
FROM alerts a JOIN exposed e ON e.user_token = a.user_token AND e.day = a.alert_date
"""
