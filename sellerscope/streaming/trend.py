"""The half-year trend kept right while payments are added, corrected and removed after loading.

A change takes what its payment counted before off the sums of one seller and adds what
it counts now to those of another, or the same. Only these sellers get new rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.config import HALF_YEAR
from sellerscope.functions.expressions import period_label, to_dollars
from sellerscope.operators.core import qualifying_payments
from sellerscope.plans.halfyear import seller_totals, trend_of_sellers
from sellerscope.session import job_dir
from sellerscope.sources.schemas import INPUTS
from sellerscope.sources.tables import read_input
from sellerscope.streaming.jobs import run_available, stream_input
from sellerscope.streaming.store import PartitionVersions

_LABELS = [p.label for p in HALF_YEAR.batches]
_TOTALLED = ("seller_daily", "chargebacks")
#: What a payment counts: for whom, in which half-year, and how much; no half-year if it doesn't qualify.
_COUNTED = "unit_token string, batch string, cents long"
_SUMS = "array<struct<batch: string, payment_cnt: long, known_cnt: long, cents: long>>"


def _range_of_ids(ids_per_part: int) -> Column:
    return F.concat(F.lit("r"), F.floor(F.col("payment_id") / ids_per_part).cast("string"))


def _bucket(buckets: int) -> Column:
    return F.concat(F.lit("b"), F.pmod(F.xxhash64("unit_token"), F.lit(buckets)).cast("string"))


def counted(payments: DataFrame, *keys: str) -> DataFrame:
    """The qualifying ones of ``payments`` with what each counts."""
    return qualifying_payments(payments).select(
        *keys, "unit_token", period_label("payment_trx_recognized_date", HALF_YEAR.batches).alias("batch"),
        F.col("amount_base_unit_usd").alias("cents"))


def _summed(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Rows of ``_COUNTED`` as sums that may be added to others; ``sign`` -1 takes them off."""
    one = F.lit(sign).cast("long")
    return rows.where(F.col("batch").isNotNull()).select(
        "unit_token", "batch", one.alias("payment_cnt"), F.when(F.col("cents").isNotNull(), one).otherwise(0).alias("known_cnt"),
        (F.coalesce("cents", F.lit(0)) * one).alias("cents"))


def sums_by_seller(sums: DataFrame) -> DataFrame:
    """One row per seller with its half-years that have payments; none are left if all were removed."""
    counts = ("payment_cnt", "known_cnt", "cents")
    each = sums.groupBy("unit_token", "batch").agg(*[F.sum(c).alias(c) for c in counts])
    here = F.when(F.col("payment_cnt") > 0, F.struct("batch", *counts))
    return each.groupBy("unit_token").agg(F.collect_list(here).cast(_SUMS).alias("sums"))


def trend_by_seller(sellers: DataFrame, totals: DataFrame) -> DataFrame:
    """``sellers`` (unit_token, sums) with their trend rows in the array ``trend``."""
    everywhere = F.aggregate("sums", F.lit(0).cast("long"), lambda n, s: n + s["payment_cnt"])

    def volume(batch: str) -> Column:
        own = F.get(F.filter("sums", lambda s: s["batch"] == batch), F.lit(0))
        # A sum is NULL if every payment it runs over has no amount; payments of other half-years add 0.
        unknown = (own["payment_cnt"] == everywhere) & (own["known_cnt"] == 0)
        return F.when(~unknown, to_dollars(own["cents"])).alias(f"{batch}_GPV_API")

    wide = [volume(b) for b in _LABELS]
    rows = trend_of_sellers(sellers.select("unit_token", F.col("sums.batch").alias("__batches"), *wide), totals)
    rows = rows.groupBy(F.col("unit_token").alias("_of")).agg(F.collect_list(F.struct(*rows.columns)).alias("trend"))
    joined = sellers.join(rows, F.col("unit_token").eqNullSafe(F.col("_of")), "left")
    return joined.select("unit_token", "sums", F.coalesce("trend", F.array().cast(rows.schema["trend"].dataType)).alias("trend"))


class ChangingTrend:
    """The stored trend and what it is computed from.

    All tables only grow: a load adds the payments that it changes and the sellers that
    it touches, and of each payment and seller the latest row holds. ``seller_daily``
    and ``chargebacks`` are summed when the first load comes, for all sellers.
    """

    def __init__(self, spark: SparkSession, source, out_dir: str, ids_per_part: int = 5_000_000, buckets: int = 16):
        self.spark, self.source = spark, source
        totals = self._joined(*seller_totals(*[spark.createDataFrame([], INPUTS[n]) for n in _TOTALLED]))
        volumes = "".join(f", `{b}_GPV_API` decimal(38,2)" for b in _LABELS)
        trend = trend_of_sellers(spark.createDataFrame([], f"unit_token string, __batches array<string>{volumes}"), totals)
        self.payments = PartitionVersions(os.path.join(out_dir, "payments"), f"payment_id long, change_id long, {_COUNTED}",
                                          _range_of_ids(ids_per_part), append=True)
        self.totals = PartitionVersions(os.path.join(out_dir, "totals"), totals.schema, _bucket(buckets))
        kinds = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in trend.schema)
        self.sellers = PartitionVersions(os.path.join(out_dir, "sellers"),
                                         f"unit_token string, loaded long, sums {_SUMS}, trend array<struct<{kinds}>>", _bucket(buckets), append=True)

    @staticmethod
    def _joined(volume: DataFrame, chargebacks: DataFrame) -> DataFrame:
        return volume.join(chargebacks, "unit_token", "full")

    def _latest_sellers(self, before: int | None = None, parts=None) -> DataFrame:
        rows = self.sellers.read(self.spark, before, parts)
        return rows.groupBy("unit_token").agg(F.max_by(F.struct("sums", "trend"), "loaded").alias("s")).select("unit_token", "s.*")

    def _store(self, sellers: DataFrame, load: int, parts=None) -> None:
        totals = self.totals.read(self.spark, parts=parts)
        self.sellers.write(trend_by_seller(sellers, totals).withColumn("loaded", F.lit(load).cast("long")), load)

    def start(self) -> None:
        """Load the payments, each id once, and compute the trend of all sellers."""
        rows = counted(read_input(self.spark, self.source, "payments"), "payment_id").distinct()
        self.payments.write(rows.withColumn("change_id", F.lit(-1).cast("long")), 0)
        totals = seller_totals(*[read_input(self.spark, self.source, n) for n in _TOTALLED])
        self.totals.write(self._joined(*totals), 0)
        self._store(sums_by_seller(_summed(self.payments.read(self.spark, before=1))), 0)

    def apply(self, changes: DataFrame, load: int) -> None:
        """Apply a load of changes (numbered from 1). Of a payment's changes, whenever
        they come, the one with the greatest id holds; a load that comes again changes nothing."""
        last = changes.groupBy("payment_id").agg(F.max_by(F.struct(*[c for c in changes.columns if c != "payment_id"]), "change_id").alias("c"))
        last = last.select("payment_id", "c.*")
        kept = counted(last.where(F.col("change_type") != "REMOVED"), "payment_id")
        new = last.select("payment_id", "change_id").join(kept, "payment_id", "left")
        held = self.payments.read(self.spark, load, self.payments.parts_of(new))
        held = held.join(new.select("payment_id"), "payment_id", "left_semi").groupBy("payment_id").agg(
            F.max_by(F.struct("change_id", "unit_token", "batch", "cents"), "change_id").alias("old"))
        new = new.join(held, "payment_id", "left").where(F.col("old").isNull() | (F.col("change_id") > F.col("old.change_id"))).persist()
        self.payments.write(new, load)
        moved = _summed(new).unionByName(_summed(new.select("old.*"), -1)).persist()
        if parts := self.sellers.parts_of(moved):
            touched = moved.select(F.col("unit_token").alias("_touched")).distinct()
            before = self._latest_sellers(load, parts).join(touched, F.col("unit_token").eqNullSafe(F.col("_touched")), "left_semi")
            self._store(sums_by_seller(before.select("unit_token", F.inline("sums")).unionByName(moved)), load, parts)
        moved.unpersist()
        new.unpersist()

    def read(self) -> DataFrame:
        """The trend as of the last load."""
        return self._latest_sellers().select(F.inline("trend"))


def changing_trend(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the payment changes that have arrived since the last run and return the trend.

    The payments themselves are loaded with the first changes.
    """
    table = ChangingTrend(spark, data_dir, out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.start()
        table.apply(batch, batch_id + 1)

    run_available(stream_input(spark, data_dir, "payment_changes", max_files_per_trigger), apply, out_dir)
    return table.read()


def trend_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changing_trend(spark, data_dir, job_dir(spark, "trend_from_changes", data_dir))
