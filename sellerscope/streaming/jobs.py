"""Continuously maintained results and merge-based loads.

Every job reads its input as a Structured Streaming file source with the
declared schema, so files are picked up once each, in any split into
micro-batches, and progress is kept in a checkpoint under the shared
checkpoint folder. Run with ``trigger(availableNow=True)`` the job processes
what has arrived and stops; run again, it resumes where it stopped.

Each micro-batch is summed and merged into a table, of which only the touched
partitions are rewritten (see :mod:`sellerscope.streaming.store`). What must
outlast a batch is in those tables, so no stream keeps state of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.functions.expressions import (
    half_year_label,
    in_period,
    millis_to_date,
    period_label,
    rating_ordinal,
    to_dollars,
    week_start,
)
from sellerscope.operators.core import latest_per_key, qualifying_payments
from sellerscope.session import job_dir
from sellerscope.sources.schemas import DECLARED, INPUTS
from sellerscope.sources.tables import check_schema, table_path
from sellerscope.streaming.store import FILE, PartitionVersions, SeenIds, SeenPieces, is_directory, month_part

#: Input that one micro-batch takes at most, so that a first run over years of data goes in steps.
BATCH_BYTES = 64 << 30
#: The half-years that the maintained period tables cover.
ALL_TIME = C.Period("all", C.ALL_HALF_YEARS[0].start, C.ALL_HALF_YEARS[-1].end)


def stream_input(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one input with its declared schema and the file of
    each row. The input is a folder of Parquet files or a single file; the
    stored schema is checked first so a type mismatch fails before the stream
    starts."""
    path = table_path(data_dir, name)
    check_schema(spark.read.parquet(path).schema, name)
    reader = spark.readStream.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if not is_directory(spark, path):
        reader, path = reader.option("pathGlobFilter", os.path.basename(path)), os.path.dirname(path)
    return reader.parquet(path).select("*", F.col("_metadata.file_path").alias(FILE))


def run_available(rows: DataFrame, apply, out_dir: str) -> None:
    """Process everything that has arrived by ``apply(batch, batch_id)``, then stop."""

    def held(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        apply(batch, batch_id)
        batch.unpersist()

    q = rows.writeStream.foreachBatch(held).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    q.trigger(availableNow=True).start().awaitTermination()


def added(keys: list[str], counts: list[str]):
    """A merge that adds the counts of old and new rows with equal keys; a sum of NULLs stays NULL."""
    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new.select(*old.columns)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    return combine


# ------------------------------------------------------------ summed streams

def cohort_membership(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Half-year API cohort pairs, each once, as payments arrive."""
    table = PartitionVersions(os.path.join(out_dir, "membership"), "unit_token string, batch string", F.col("batch"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        pairs = qualifying_payments(batch).select(
            "unit_token", period_label("payment_trx_recognized_date", C.HALF_YEAR.batches).alias("batch")).distinct()
        table.merge(pairs, batch_id, lambda old, new: old.unionByName(new).distinct())

    run_available(stream_input(spark, data_dir, "payments", max_files_per_trigger), apply, out_dir)
    return table.read(spark)


def seller_daily_totals(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Per seller and recognition day: volume cents and payments, each
    payment id counted once however late its copy arrives."""
    keys = ["unit_token", "payment_trx_recognized_date"]
    table = PartitionVersions(os.path.join(out_dir, "totals"),
                              "unit_token string, payment_trx_recognized_date date, gpv_cents long, payment_cnt long",
                              month_part("payment_trx_recognized_date"))
    seen = SeenIds(os.path.join(out_dir, "seen"), "payment_id", "payment_trx_recognized_date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where((F.col("is_gpv") == 1) & F.col("unit_token").isNotNull())
        new = seen.new_rows(rows.select("payment_id", *keys, "amount_base_unit_usd"), batch_id)
        sums = new.groupBy(*keys).agg(F.sum("amount_base_unit_usd").alias("gpv_cents"),
                                      F.count(F.lit(1)).alias("payment_cnt"))
        table.merge(sums, batch_id, added(keys, ["gpv_cents", "payment_cnt"]))
        new.unpersist()

    run_available(stream_input(spark, data_dir, "payments", max_files_per_trigger), apply, out_dir)
    return table.read(spark)


def weekly_rule_sellers(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Results, distinct sellers and flags per Monday week. The table keeps
    one counter per (week, seller), so a week's distinct count stays exact
    across micro-batches."""
    keys = ["week_start", "user_token"]
    table = PartitionVersions(os.path.join(out_dir, "counts"), "week_start date, user_token string, n long, f long",
                              month_part("week_start"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums = batch.where(F.col("created_at_millis").isNotNull()).groupBy(
            week_start(millis_to_date("created_at_millis")).alias("week_start"), "user_token").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("rule_outcome") == F.lit("FLAG")).alias("f"))
        table.merge(sums, batch_id, added(keys, ["n", "f"]))

    run_available(stream_input(spark, data_dir, "rule_results", max_files_per_trigger), apply, out_dir)
    return table.read(spark).groupBy("week_start").agg(
        F.sum("n").alias("result_cnt"), F.count("user_token").alias("seller_cnt"), F.sum("f").alias("flag_cnt"))


def chargeback_totals(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None,
                      span: C.Period = ALL_TIME) -> DataFrame:
    """Per seller and half-year of the disputed payment: disputes, chargeback
    and loss dollars, each dispute id counted once."""
    keys = ["user_token", "batch"]
    table = PartitionVersions(os.path.join(out_dir, "totals"),
                              "user_token string, batch string, cb_cnt long, cb_cents long, loss_cents long", F.col("batch"))
    seen = SeenIds(os.path.join(out_dir, "seen"), "chargeback_id", "day")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("chargeback_id", "user_token", F.to_date("payment_created_at").alias("day"),
                            "chargeback_cents", "loss_cents").where(in_period("day", span))
        new = seen.new_rows(rows, batch_id)
        sums = new.groupBy("user_token", half_year_label("day").alias("batch")).agg(
            F.count(F.lit(1)).alias("cb_cnt"), F.sum("chargeback_cents").alias("cb_cents"),
            F.sum("loss_cents").alias("loss_cents"))
        table.merge(sums, batch_id, added(keys, ["cb_cnt", "cb_cents", "loss_cents"]))
        new.unpersist()

    run_available(stream_input(spark, data_dir, "chargebacks", max_files_per_trigger), apply, out_dir)
    return table.read(spark).select("user_token", "batch", "cb_cnt", to_dollars("cb_cents").alias("cb_dllr"),
                                    to_dollars("loss_cents").alias("loss_dllr"))


# ------------------------------------------------------------ merge loads

def _bucket(col: str, buckets: int) -> Column:
    return F.concat(F.lit("b"), F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("string"))


def payments_table(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None,
                   ids_per_part: int = 5_000_000) -> DataFrame:
    """Raw payment files merged into a table keyed by payment id. Partitions
    are ranges of ids, which rise in creation order, so a load rewrites only
    the latest ranges, and a payment keeps its partition whatever changes in
    it. A later load wins; within one load the latest recognition date does."""
    names = INPUTS["payments"].names
    table = PartitionVersions(os.path.join(out_dir, "table"), INPUTS["payments"],
                              F.concat(F.lit("r"), F.floor(F.col("payment_id") / ids_per_part).cast("string")))

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        order = F.struct("payment_trx_recognized_date", F.xxhash64(*names))
        latest = new.groupBy("payment_id").agg(F.max_by(F.struct(*names), order).alias("__r")).select("__r.*")
        return old.join(new.select("payment_id"), "payment_id", "left_anti").select(*names).unionByName(latest)

    run_available(stream_input(spark, data_dir, "payments", max_files_per_trigger),
                  lambda batch, batch_id: table.merge(batch.select(*names), batch_id, combine), out_dir)
    return table.read(spark)


def merge_latest_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Latest review(s) per seller of the target rows and new reviews
    together: the greatest non-NULL time wins and ties all stay; a seller
    with only NULL times keeps one row of NULLs. Of a review that comes
    again, its latest update counts."""
    names = ["user_token", "review_id", "updated_at", "credit_risk_rating"]
    rows = old.select(*names, F.lit(0).alias("__new")).unionByName(new.select(*names, F.lit(1).alias("__new")))
    timed = rows.where(F.col("updated_at").isNotNull()).groupBy("user_token", "review_id").agg(
        F.max(F.struct("updated_at", "__new", "credit_risk_rating")).alias("__r")).select(
        "user_token", "review_id", "__r.updated_at", "__r.credit_risk_rating")
    latest = latest_per_key(timed, ["user_token"], "updated_at")
    untimed = rows.groupBy("user_token").agg(F.max("updated_at").alias("updated_at")).where("updated_at is null")
    return latest.unionByName(untimed, allowMissingColumns=True).withColumn("sqrr", rating_ordinal("credit_risk_rating"))


def latest_ratings(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None,
                   buckets: int = 16) -> DataFrame:
    """Seller-to-latest-rating table maintained by merging review batches."""
    table = PartitionVersions(
        os.path.join(out_dir, "table"),
        "user_token string, review_id long, updated_at timestamp_ntz, credit_risk_rating string, sqrr int",
        _bucket("user_token", buckets))
    run_available(stream_input(spark, data_dir, "risk_reviews", max_files_per_trigger),
                  lambda batch, batch_id: table.merge(batch, batch_id, merge_latest_ratings), out_dir)
    return table.read(spark)


def merge_latest_exposure(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per seller: the latest snapshot date, the greatest non-NULL exposure on
    it and its row count, combining the target row with new snapshots."""
    top = latest_per_key(old.unionByName(new), ["user_token"], "latest_date")
    return top.groupBy("user_token", "latest_date").agg(
        F.max("presale_dllr").alias("presale_dllr"), F.sum("row_cnt").alias("row_cnt"))


def latest_exposure(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None,
                    buckets: int = 16) -> DataFrame:
    """Each seller's most recent exposure snapshot, merged from weekly loads;
    what a load sends again isn't counted again."""
    table = PartitionVersions(os.path.join(out_dir, "table"),
                              "user_token string, latest_date date, presale_dllr decimal(20,2), row_cnt long",
                              _bucket("user_token", buckets))
    seen = SeenPieces(os.path.join(out_dir, "pieces"), "cohort_date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = seen.new_rows(batch, batch_id).groupBy("user_token", F.col("cohort_date").alias("latest_date")).agg(
            F.max("non_delivery_exposure").alias("presale_dllr"), F.count(F.lit(1)).alias("row_cnt"))
        table.merge(rows, batch_id, merge_latest_exposure)

    run_available(stream_input(spark, data_dir, "exposure_snapshots", max_files_per_trigger), apply, out_dir)
    return table.read(spark)


def period_sums_incremental(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger=None,
                            span: C.Period = ALL_TIME) -> DataFrame:
    """Per seller half-year volume sums kept current from loads of daily
    totals. Late rows are added to their half-year; rows that are sent again
    are recognised as a load or a day that came before, and left out."""
    keys, counts = ["user_token", "batch"], ["cents", "day_rows"]
    table = PartitionVersions(os.path.join(out_dir, "sums"), "user_token string, batch string, cents long, day_rows long",
                              F.col("batch"))
    day = "payment_trx_recognized_date"
    seen = SeenPieces(os.path.join(out_dir, "pieces"), day)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = seen.new_rows(batch.where(in_period(day, span)), batch_id)
        sums = rows.groupBy("user_token", half_year_label(day).alias("batch")).agg(
            F.sum("gpv_payment_amount_base_unit_usd").alias("cents"), F.count(F.lit(1)).alias("day_rows"))
        table.merge(sums, batch_id, added(keys, counts))

    run_available(stream_input(spark, data_dir, "seller_daily", max_files_per_trigger), apply, out_dir)
    return table.read(spark).select("user_token", "batch", to_dollars("cents").alias("gpv_dllr"), "day_rows")


# ------------------------------------------------------------- runners

def stream_cohort_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_membership(spark, data_dir, job_dir(spark, "stream_cohort_membership", data_dir))


def stream_seller_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_daily_totals(spark, data_dir, job_dir(spark, "stream_seller_daily_totals", data_dir))


def stream_weekly_rule_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_rule_sellers(spark, data_dir, job_dir(spark, "stream_weekly_rule_sellers", data_dir))


def stream_chargeback_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargeback_totals(spark, data_dir, job_dir(spark, "stream_chargeback_totals", data_dir))


def payments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_table(spark, data_dir, job_dir(spark, "payments_ingest", data_dir))


def latest_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(spark, data_dir, job_dir(spark, "latest_rating_upsert", data_dir))


def exposure_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_exposure(spark, data_dir, job_dir(spark, "exposure_latest_upsert", data_dir))


def incremental_period_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_sums_incremental(spark, data_dir, job_dir(spark, "incremental_period_sums", data_dir))
