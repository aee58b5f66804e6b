"""Incidents: rule flags of a seller that follow each other within a day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions.expressions import millis_to_date, millis_to_timestamp
from sellerscope.session import job_dir
from sellerscope.streaming.jobs import run_available, stream_input
from sellerscope.streaming.store import PartitionVersions, month_part

#: At this distance between two flags a new burst begins.
GAP_MILLIS = 24 * 60 * 60 * 1000
_DAYS = "user_token string, day date, first_millis long, last_millis long, flag_cnt long, rules array<string>"


def flag_days(results: DataFrame) -> DataFrame:
    """Flags of each seller and UTC day as one row: less than a day apart, they belong to one burst."""
    flags = results.where((F.col("rule_outcome") == "FLAG") & F.col("user_token").isNotNull() & F.col("created_at_millis").isNotNull())
    return flags.groupBy("user_token", millis_to_date("created_at_millis").alias("day")).agg(
        F.min("created_at_millis").alias("first_millis"), F.max("created_at_millis").alias("last_millis"),
        F.count(F.lit(1)).alias("flag_cnt"), F.collect_set("rule_name").alias("rules"))


def bursts_of_days(days: DataFrame) -> DataFrame:
    """One row per burst. Days may come in several parts; only days of a seller are put in order, not flags."""
    days = days.groupBy("user_token", "day").agg(
        F.min("first_millis").alias("first_millis"), F.max("last_millis").alias("last_millis"), F.sum("flag_cnt").alias("flag_cnt"),
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"))
    by_day = Window.partitionBy("user_token").orderBy("day")
    begins = F.coalesce(F.col("first_millis") - F.lag("last_millis").over(by_day) >= GAP_MILLIS, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(by_day))
    return numbered.groupBy("user_token", "burst").agg(
        millis_to_timestamp(F.min("first_millis")).alias("burst_start"), millis_to_timestamp(F.max("last_millis")).alias("burst_end"),
        F.sum("flag_cnt").alias("flag_cnt"),
        F.size(F.array_distinct(F.flatten(F.collect_list("rules")))).cast("long").alias("rule_cnt")).drop("burst")


def flag_bursts(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the rule results that have arrived since the last run and return all bursts.

    What is kept are the flags of each day. A late flag adds to its day, so it can join
    two bursts into one, and no time limit makes it too late.
    """
    table = PartitionVersions(os.path.join(out_dir, "days"), _DAYS, month_part("day"), append=True)
    run_available(stream_input(spark, data_dir, "rule_results", max_files_per_trigger),
                  lambda batch, batch_id: table.write(flag_days(batch), batch_id), out_dir)
    return bursts_of_days(table.read(spark))


def rule_flag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_bursts(spark, data_dir, job_dir(spark, "rule_flag_bursts", data_dir))
