"""What was known of sellers when something happened, and how exposure is spread over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions.expressions import MONEY, rating_ordinal
from sellerscope.operators.asof import as_of
from sellerscope.sources.tables import read_input


def build_payment_rating_history(payments: DataFrame, decisions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each payment with its seller's rating and exposure when it was taken.

    Of decisions at one time the last one counts, also if its rating is unknown. The
    exposure is the greatest one of the latest snapshot date.
    """
    paid = payments.select("payment_id", "unit_token", "payment_created_at").distinct()
    rated = decisions.groupBy("user_token", "decided_at").agg(
        rating_ordinal(F.max_by("credit_risk_rating", "decision_id")).alias("sqrr"))
    exposed = snapshots.groupBy("user_token", F.col("cohort_date").alias("snapshot_date")).agg(
        F.max("non_delivery_exposure").alias("presale_dllr"))
    return as_of(paid, "unit_token", "payment_created_at",
                 [(rated, "user_token", "decided_at"), (exposed, "user_token", "snapshot_date")])


def build_exposure_concentration(snapshots: DataFrame, percents: tuple[int, ...] = (1, 5, 10), bands_per_doubling: int = 64) -> DataFrame:
    """The share of each date's exposure that its largest ``percents`` percent of exposed sellers hold.

    Equal exposures are counted first and then summed in bands of about one percent of
    their size. Whole bands make up most of a top group; only the band in which it ends is put in order.
    """
    sellers = snapshots.groupBy("cohort_date", "user_token").agg(F.max("non_delivery_exposure").alias("dllr")).where("dllr > 0")
    band = F.floor(F.log2(F.col("dllr").cast("double")) * bands_per_doubling)
    values = sellers.groupBy("cohort_date", "dllr").agg(F.count(F.lit(1)).alias("cnt")).withColumn("band", band)
    bands = values.groupBy("cohort_date", "band").agg(
        F.sum("cnt").alias("cnt"), F.sum((F.col("dllr") * F.col("cnt")).cast(MONEY)).cast(MONEY).alias("dllr"))
    date = Window.partitionBy("cohort_date")
    bands = bands.select(
        "cohort_date", "band", "cnt", "dllr", (F.sum("cnt").over(date.orderBy(F.desc("band"))) - F.col("cnt")).alias("above"),
        F.sum("cnt").over(date).alias("exposed_cnt"), F.sum("dllr").over(date).alias("all_dllr"))
    bands = bands.withColumn("top_pct", F.explode(F.array(*map(F.lit, percents)))).withColumn("top_cnt", F.ceil(F.col("exposed_cnt") * F.col("top_pct") / 100)).where("above < top_cnt")
    whole = F.col("above") + F.col("cnt") <= F.col("top_cnt")
    totals = bands.groupBy("cohort_date", "top_pct", "exposed_cnt", "top_cnt", "all_dllr").agg(
        F.sum(F.when(whole, F.col("dllr"))).alias("whole"))
    last = bands.where(~whole).select("cohort_date", "band", "top_pct", (F.col("top_cnt") - F.col("above")).alias("wanted"))
    inside = Window.partitionBy("cohort_date", "band", "top_pct").orderBy(F.desc("dllr"))
    taken = F.least("cnt", F.greatest(F.lit(0), F.col("wanted") - F.sum("cnt").over(inside) + F.col("cnt")))
    cut = values.join(last, ["cohort_date", "band"]).select("cohort_date", "top_pct", (F.col("dllr") * taken).cast(MONEY).alias("dllr"))
    cut = cut.groupBy("cohort_date", "top_pct").agg(F.sum("dllr").alias("part"))
    top = (F.coalesce("whole", F.lit(0)) + F.coalesce("part", F.lit(0))).cast(MONEY)
    return totals.join(cut, ["cohort_date", "top_pct"], "left").select(
        "cohort_date", "top_pct", "exposed_cnt", "top_cnt", top.alias("top_dllr"),
        (top.cast("double") / F.col("all_dllr").cast("double")).alias("top_share"))


def payment_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_payment_rating_history(*[read_input(spark, data_dir, n) for n in ("payments", "rating_decisions", "exposure_snapshots")])


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_exposure_concentration(read_input(spark, data_dir, "exposure_snapshots"))
