"""Numbers of distinct sellers in any span of months, from small summaries of each day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.operators.core import qualifying_payments
from sellerscope.session import job_dir
from sellerscope.streaming.jobs import run_available, stream_input
from sellerscope.streaming.store import PartitionVersions, month_part

#: Two to this power sellers are kept in a summary: exact below, a standard error of 1.1% beyond.
SKETCH_SIZE = 13


def seller_sketches(payments: DataFrame) -> DataFrame:
    """One summary of the sellers of each day and product; repeated payments change nothing."""
    sellers = qualifying_payments(payments).where(F.col("unit_token").isNotNull())
    return sellers.groupBy(F.col("payment_trx_recognized_date").alias("day"), "product_name").agg(
        F.theta_sketch_agg("unit_token", SKETCH_SIZE).alias("sellers"))


def sellers_of_spans(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Sellers of each product in every span of months between the months ``first`` and
    ``last`` in which it has any, and how many of them were there in the first and the last month."""
    months = sketches.groupBy("product_name", F.trunc("day", "month").alias("month")).agg(
        F.theta_union_agg("sellers", SKETCH_SIZE).alias("sellers"))
    spans = months.withColumn("first_month", F.explode(F.expr(f"sequence(date'{first}', month, interval 1 month)")))
    spans = spans.withColumn("last_month", F.explode(F.expr(f"sequence(month, date'{last}', interval 1 month)")))
    at = lambda end: F.max(F.when(F.col("month") == F.col(end), F.col("sellers")))
    spans = spans.groupBy("product_name", "first_month", "last_month").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sellers", SKETCH_SIZE)).cast("double").alias("seller_cnt_est"),
        at("first_month").alias("_first"), at("last_month").alias("_last"))
    both = F.theta_sketch_estimate(F.theta_intersection("_first", "_last")).cast("double")
    returning = F.when(F.col("first_month") == F.col("last_month"), F.col("seller_cnt_est")).otherwise(F.coalesce(both, F.lit(0.0)))
    return spans.select("product_name", "first_month", "last_month", "seller_cnt_est", returning.alias("returning_cnt_est"))


def distinct_sellers(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Summarise the payments that have arrived since the last run, then answer every span from the summaries alone.

    Earlier summaries stay as they are; late payments of a day add another one.
    """
    table = PartitionVersions(os.path.join(out_dir, "days"), "day date, product_name string, sellers binary", month_part("day"), append=True)
    run_available(stream_input(spark, data_dir, "payments", max_files_per_trigger),
                  lambda batch, batch_id: table.write(seller_sketches(batch), batch_id), out_dir)
    return sellers_of_spans(table.read(spark), C.QUALIFYING_START.replace(day=1).isoformat(), C.QUALIFYING_END.replace(day=1).isoformat())


def distinct_sellers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_sellers(spark, data_dir, job_dir(spark, "distinct_sellers_any_period", data_dir))
