"""Quarter risk analysis: 2019Q1 against 2021Q1.

The same skeleton as the half-year analysis (cohort, period sums, trend) for
two quarters, then each trend row is joined to the seller's non-delivery
exposure on a fixed snapshot Monday near quarter end and to the seller's
latest credit risk rating. Reports give totals, distinct sellers and
chargeback and loss rates by quarter and band, the annualized weekly number
of rated sellers hit by risk rules, and 2021Q1 totals by rating and band.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.functions.expressions import (
    annualized_band,
    millis_to_date,
    pick_period,
    rating_ordinal,
    ratio_bps,
    week_start,
)
from sellerscope.operators.core import (
    Measure,
    cohort,
    keep_keys,
    latest_per_key,
    money_sum,
    ordered,
    period_sums,
    qualifying_payments,
)
from sellerscope.sources.tables import read_input

QT = C.QUARTER
_LABELS = [p.label for p in QT.batches]
_Q2021 = "2021Q1"
_TREND_COLS = ["batch", "unit_token", "gpv_dllr", "annualized_gpv_band", "cb_dllr", "loss_dllr"]
_RATED_COLS = ["unit_token", "sqrr", "batch", "annualized_gpv_band", "gpv_dllr", "cb_dllr",
               "loss_dllr", "presale_dllr"]


# ---------------------------------------------------------------- stages

def build_qtr_cohort(payments: DataFrame) -> DataFrame:
    """Distinct (unit_token, batch) of qualifying payments; batch is 2019Q1,
    2021Q1 or NULL for the other qualifying dates."""
    return cohort(qualifying_payments(payments), QT.batches)


def build_qtr_total_gpv(seller_daily: DataFrame, qtr_cohort: DataFrame) -> DataFrame:
    """Total daily volume of every cohort seller (NULL-batch ones included)
    for each quarter, 31 March included."""
    sums = period_sums(seller_daily, "user_token",
                       [Measure("gpv_payment_amount_base_unit_usd", "_GPV", QT.batches,
                                "payment_trx_recognized_date")])
    return keep_keys(sums, qtr_cohort, "user_token", "unit_token")


def build_qtr_cb_loss(chargebacks: DataFrame, qtr_cohort: DataFrame) -> DataFrame:
    """Chargeback and loss dollars of cohort sellers per quarter, by payment
    creation time up to 00:00:00 on 31 March."""
    sums = period_sums(chargebacks, "user_token", [
        Measure("chargeback_cents", "_cb", QT.batches, "payment_created_at", timestamp=True),
        Measure("loss_cents", "_loss", QT.batches, "payment_created_at", timestamp=True),
    ])
    return keep_keys(sums, qtr_cohort, "user_token", "unit_token")


def trend_rows(cohort_rows: DataFrame, gpv: DataFrame, cb_loss: DataFrame, labels, periods_per_year: int) -> DataFrame:
    """Cohort rows with non-NULL batch, each with its period's volume, band,
    chargebacks and losses picked from the wide per-seller tables."""
    rows = (
        cohort_rows.where(F.col("batch").isNotNull())
        .join(gpv.withColumnRenamed("user_token", "unit_token"), "unit_token", "left")
        .join(cb_loss.withColumnRenamed("user_token", "unit_token"), "unit_token", "left")
    )
    picked = rows.select(
        "batch",
        "unit_token",
        pick_period("batch", {b: f"{b}_GPV" for b in labels}).alias("gpv_dllr"),
        pick_period("batch", {b: f"{b}_cb" for b in labels}).alias("cb_dllr"),
        pick_period("batch", {b: f"{b}_loss" for b in labels}).alias("loss_dllr"),
    )
    return picked.select(
        "batch", "unit_token", "gpv_dllr",
        annualized_band("gpv_dllr", periods_per_year).alias("annualized_gpv_band"),
        "cb_dllr", "loss_dllr",
    )


def build_qtr_trend(qtr_cohort: DataFrame, qtr_total_gpv: DataFrame, qtr_cb_loss: DataFrame) -> DataFrame:
    """One row per labelled cohort row with volume, annualized band (times 4),
    chargebacks and losses of that quarter."""
    return trend_rows(qtr_cohort, qtr_total_gpv, qtr_cb_loss, _LABELS, QT.periods_per_year)


def snapshots_by_batch(snapshots: DataFrame, dates: dict[str, dt.date]) -> DataFrame:
    """Snapshot rows on the given dates, labelled with the batch whose date
    they fall on (one scan serves every quarter)."""
    label = None
    for b, d in dates.items():
        cond = F.col("cohort_date") == F.lit(d)
        label = F.when(cond, F.lit(b)) if label is None else label.when(cond, F.lit(b))
    return snapshots.where(F.col("cohort_date").isin(list(dates.values()))).select(
        F.col("user_token").alias("unit_token"),
        label.alias("batch"),
        F.col("non_delivery_exposure").alias("presale_dllr"),
    )


def build_qtr_exposure(qtr_trend: DataFrame, snapshots: DataFrame, batches) -> DataFrame:
    """Trend rows of ``batches`` paired with every snapshot of the same seller
    on that batch's snapshot date. Sellers without one are dropped; repeated
    snapshots each give a row."""
    dates = {b: QT.snapshot_dates[b] for b in batches}
    trend = qtr_trend.where(F.col("batch").isin(list(batches)))
    return trend.join(snapshots_by_batch(snapshots, dates), ["unit_token", "batch"], "inner").select(
        *_TREND_COLS, "presale_dllr"
    )


def build_qtr_exposure_union(qtr_trend: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Both quarters' exposure rows, each distinct row once. Computed from one
    snapshot scan and one join instead of a union of two joins."""
    return build_qtr_exposure(qtr_trend, snapshots, _LABELS).distinct()


def latest_ratings(risk_reviews: DataFrame) -> DataFrame:
    """(unit_token, sqrr) of every review at its seller's latest non-NULL
    ``updated_at``; ties each give a row."""
    latest = latest_per_key(risk_reviews.select("user_token", "updated_at", "credit_risk_rating"),
                            ["user_token"], "updated_at")
    return latest.select(F.col("user_token").alias("unit_token"),
                         rating_ordinal("credit_risk_rating").alias("sqrr"))


def build_qtr_rated_sellers(qtr_exposure_union: DataFrame, risk_reviews: DataFrame) -> DataFrame:
    """Exposure rows with the seller's latest-ever rating as 1..5. Tied latest
    reviews multiply rows; no review, only NULL times or an unknown label give
    one row with NULL sqrr."""
    return qtr_exposure_union.join(latest_ratings(risk_reviews), "unit_token", "left").select(*_RATED_COLS)


def _rated_totals(rows: DataFrame, keys) -> DataFrame:
    g = rows.groupBy(*keys).agg(
        money_sum("gpv_dllr"),
        money_sum("cb_dllr"),
        money_sum("loss_dllr"),
        money_sum("presale_dllr"),
        F.count_distinct("unit_token").alias("seller_cnt"),
    )
    return g.withColumn("cb_rate", ratio_bps("cb_dllr", "gpv_dllr")).withColumn(
        "loss_rate", ratio_bps("loss_dllr", "gpv_dllr"))


def build_qtr_risk_rate_report(qtr_rated_sellers: DataFrame) -> DataFrame:
    """Totals, distinct sellers and rates in basis points (ratios of sums) per
    quarter and band."""
    g = _rated_totals(qtr_rated_sellers, ["batch", "annualized_gpv_band"])
    return ordered(g, "batch", "annualized_gpv_band").select(
        "batch", "annualized_gpv_band", "gpv_dllr", "cb_dllr", "loss_dllr", "presale_dllr",
        "seller_cnt", "cb_rate", "loss_rate")


def build_qtr_rating_rate_report(qtr_rated_sellers: DataFrame) -> DataFrame:
    """Totals, distinct sellers and rates in basis points per quarter and rating."""
    g = _rated_totals(qtr_rated_sellers, ["batch", "sqrr"])
    return ordered(g, "batch", "sqrr").select(
        "batch", "sqrr", "seller_cnt", "gpv_dllr", "cb_dllr", "loss_dllr", "presale_dllr",
        "cb_rate", "loss_rate")


def rule_weeks(rule_results: DataFrame) -> DataFrame:
    """(unit_token, Monday week) of every rule result in the window. The epoch
    filter is on the raw column so it reaches the scan."""
    lo, hi = C.RULE_WINDOW_MILLIS
    return (
        rule_results
        .where(F.col("created_at_millis").between(lo, hi) & F.col("user_token").isNotNull())
        .select(F.col("user_token").alias("unit_token"),
                week_start(millis_to_date("created_at_millis")).alias("week"))
    )


def build_qtr_rule_volume_report(qtr_rated_sellers: DataFrame, rule_results: DataFrame,
                                 bands=None, approximate: bool = False) -> DataFrame:
    """Per rating: the mean over non-empty weeks of distinct rated sellers with
    a rule result that week, times 52. With ``bands``, only rated rows in those
    bands take part; with ``approximate``, weekly counts are HyperLogLog
    estimates."""
    rated = qtr_rated_sellers
    if bands is not None:
        rated = rated.where(F.col("annualized_gpv_band").isin(list(bands)))
    pairs = rated.where(F.col("unit_token").isNotNull()).select("unit_token", "sqrr").distinct()
    weeks = rule_weeks(rule_results)
    if approximate:
        joined = weeks.join(pairs, "unit_token")  # a sketch needs no distinct rows
        weekly = joined.groupBy("week", "sqrr").agg(
            F.approx_count_distinct("unit_token", 0.01).alias("weekly_cnt"))
        name = "annualized_seller_cnt_est"
    else:
        # Both sides are distinct, so every (token, week, sqrr) occurs once.
        joined = weeks.distinct().join(pairs, "unit_token")
        weekly = joined.groupBy("week", "sqrr").agg(F.count(F.lit(1)).alias("weekly_cnt"))
        name = "annualized_seller_cnt"
    out = weekly.groupBy("sqrr").agg((F.avg("weekly_cnt") * F.lit(float(C.WEEKS_PER_YEAR))).alias(name))
    return ordered(out, "sqrr")


def build_qtr_rating_report(qtr_rated_sellers: DataFrame) -> DataFrame:
    """2021Q1 row counts and totals by rating and band; repeated rows count."""
    rows = qtr_rated_sellers.where(F.col("batch") == F.lit(_Q2021))
    g = rows.groupBy("sqrr", "annualized_gpv_band").agg(
        F.count("unit_token").alias("seller_cnt"),
        money_sum("gpv_dllr"),
        money_sum("cb_dllr"),
        money_sum("loss_dllr"),
        money_sum("presale_dllr"),
    )
    return ordered(g, "sqrr", "annualized_gpv_band")


def build_qtr_exposure_band_report(qtr_exposure_2021: DataFrame) -> DataFrame:
    """Distinct sellers and summed exposure per band of the 2021Q1 exposure
    rows, before identical snapshots are collapsed."""
    g = qtr_exposure_2021.groupBy("batch", "annualized_gpv_band").agg(
        F.count_distinct("unit_token").alias("seller_cnt"),
        money_sum("presale_dllr"),
    )
    return ordered(g, "batch", "annualized_gpv_band")


def build_qtr_rated_2021_sellers(qtr_exposure_union: DataFrame, risk_reviews: DataFrame) -> DataFrame:
    """Rated rows of sellers having a 2021Q1 exposure row, their 2019Q1 rows
    included. A seller has a few exposure rows, so a window finds it without
    computing them twice."""
    has_2021 = F.max(F.col("batch") == F.lit(_Q2021)).over(Window.partitionBy("unit_token"))
    rows = qtr_exposure_union.withColumn("__has", has_2021).where("__has").drop("__has")
    return build_qtr_rated_sellers(rows, risk_reviews)


def build_approx_band_seller_counts(qtr_rated_sellers: DataFrame) -> DataFrame:
    """The rate report with HyperLogLog seller counts (one shuffle fewer)."""
    g = qtr_rated_sellers.groupBy("batch", "annualized_gpv_band").agg(
        money_sum("gpv_dllr"),
        money_sum("cb_dllr"),
        money_sum("loss_dllr"),
        money_sum("presale_dllr"),
        F.approx_count_distinct("unit_token", 0.01).cast("double").alias("seller_cnt_est"),
    )
    g = g.withColumn("cb_rate", ratio_bps("cb_dllr", "gpv_dllr")).withColumn(
        "loss_rate", ratio_bps("loss_dllr", "gpv_dllr"))
    return ordered(g, "batch", "annualized_gpv_band")


# ------------------------------------------------------------ from inputs

class QuarterInputs:
    """The raw inputs of the quarter analysis, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_input(self.spark, self.data_dir, name)


def _trend(i: QuarterInputs) -> DataFrame:
    """The trend over the raw inputs with the payments read once: the
    per-seller volume and chargeback sums are joined to the cohort rows
    without first being cut to cohort sellers, which the left joins from the
    cohort side make unnecessary, so no second cohort pass feeds a semi join."""
    qc = build_qtr_cohort(i.payments)
    gpv = period_sums(i.seller_daily, "user_token",
                      [Measure("gpv_payment_amount_base_unit_usd", "_GPV", QT.batches,
                               "payment_trx_recognized_date")])
    cb = period_sums(i.chargebacks, "user_token", [
        Measure("chargeback_cents", "_cb", QT.batches, "payment_created_at", timestamp=True),
        Measure("loss_cents", "_loss", QT.batches, "payment_created_at", timestamp=True),
    ])
    return build_qtr_trend(qc, gpv, cb)


def _union(i: QuarterInputs) -> DataFrame:
    return build_qtr_exposure_union(_trend(i), i.exposure_snapshots)


def _rated(i: QuarterInputs) -> DataFrame:
    return build_qtr_rated_sellers(_union(i), i.risk_reviews)


def qtr_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_qtr_cohort(QuarterInputs(spark, data_dir).payments)


def qtr_total_gpv(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_total_gpv(i.seller_daily, build_qtr_cohort(i.payments))


def qtr_cb_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_cb_loss(i.chargebacks, build_qtr_cohort(i.payments))


def qtr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trend(QuarterInputs(spark, data_dir))


def qtr_exposure_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_exposure(_trend(i), i.exposure_snapshots, ["2021Q1"])


def qtr_exposure_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_exposure(_trend(i), i.exposure_snapshots, ["2019Q1"])


def qtr_exposure_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(QuarterInputs(spark, data_dir))


def qtr_rated_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rated(QuarterInputs(spark, data_dir))


def qtr_risk_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_qtr_risk_rate_report(_rated(QuarterInputs(spark, data_dir)))


def qtr_rating_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_qtr_rating_rate_report(_rated(QuarterInputs(spark, data_dir)))


def qtr_rule_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_rule_volume_report(_rated(i), i.rule_results)


def qtr_large_rule_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_rule_volume_report(_rated(i), i.rule_results, bands=C.LARGE_BANDS)


def approx_weekly_rule_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_rule_volume_report(_rated(i), i.rule_results, approximate=True)


def qtr_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_qtr_rating_report(_rated(QuarterInputs(spark, data_dir)))


def qtr_exposure_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_qtr_exposure_band_report(qtr_exposure_2021(spark, data_dir))


def qtr_rated_2021_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    i = QuarterInputs(spark, data_dir)
    return build_qtr_rated_2021_sellers(_union(i), i.risk_reviews)


def approx_band_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_band_seller_counts(_rated(QuarterInputs(spark, data_dir)))
