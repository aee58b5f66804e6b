"""Half-year API seller analysis.

Sellers who took a qualifying API payment in a half-year from 2019H1 to
2021H1 form that half-year's cohort. For each cohort row the analysis
attaches the seller's total volume (from the daily summary), API volume,
chargebacks and losses of that half-year, bands the seller by annualized
volume and flags sellers whose API volume is more than half of their total.
Two reports summarize the rows by API flag and by band.

``build_*`` functions take DataFrames and return the stage as a lazy
DataFrame; the functions named like the stages take ``(spark, data_dir)``,
read the inputs and run the whole chain up to that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.functions.expressions import (
    annualized_band,
    only_in_period,
    period_label,
    pick_period,
    share_above,
)
from sellerscope.operators.core import (
    Measure,
    cohort,
    keep_keys,
    money_sum,
    ordered,
    period_sums,
    qualifying_payments,
)
from sellerscope.sources.tables import read_input

HY = C.HALF_YEAR
_LABELS = [p.label for p in HY.batches]
_Q1 = HY.q1_volume.label


# ---------------------------------------------------------------- stages

def build_hy_cohort(payments: DataFrame) -> DataFrame:
    """Distinct (unit_token, batch): the half-years in which each seller had a
    qualifying payment. A NULL token is kept."""
    return cohort(qualifying_payments(payments), HY.batches)


def build_hy_api_gpv(payments: DataFrame) -> DataFrame:
    """Qualifying API volume in dollars per seller, one column per half-year
    plus ``2021Q1_GPV_API`` (1 January to 30 March 2021)."""
    return period_sums(
        qualifying_payments(payments),
        "unit_token",
        [Measure("amount_base_unit_usd", "_GPV_API", [*HY.batches, HY.q1_volume],
                 "payment_trx_recognized_date")],
    )


def build_hy_total_gpv(seller_daily: DataFrame, hy_cohort: DataFrame) -> DataFrame:
    """Total daily volume of cohort sellers per half-year and for 2021Q1
    (ending 30 March). Every daily row counts, whatever its date, so a seller
    with rows only outside the periods gets 0 rather than NULL."""
    sums = period_sums(
        seller_daily,
        "user_token",
        [Measure("gpv_payment_amount_base_unit_usd", "_GPV", [*HY.batches, HY.q1_volume],
                 "payment_trx_recognized_date")],
    )
    return keep_keys(sums, hy_cohort, "user_token", "unit_token")


def build_hy_cb_loss(chargebacks: DataFrame, hy_cohort: DataFrame) -> DataFrame:
    """Chargeback and loss dollars of cohort sellers per half-year and for
    2021Q1 (ending 31 March), by the disputed payment's creation time."""
    periods = [*HY.batches, HY.q1_chargebacks]
    sums = period_sums(
        chargebacks,
        "user_token",
        [
            Measure("chargeback_cents", "_cb", periods, "payment_created_at", timestamp=True),
            Measure("loss_cents", "_loss", periods, "payment_created_at", timestamp=True),
        ],
    )
    return keep_keys(sums, hy_cohort, "user_token", "unit_token")


def build_hy_trend(hy_cohort: DataFrame, hy_total_gpv: DataFrame, hy_cb_loss: DataFrame,
                   hy_api_gpv: DataFrame) -> DataFrame:
    """One row per cohort row with that half-year's measures, annualized band
    and API-share flag. Sellers missing from a measure table get NULL."""
    rows = (
        hy_cohort
        .join(hy_total_gpv.withColumnRenamed("user_token", "unit_token"), "unit_token", "left")
        .join(hy_cb_loss.withColumnRenamed("user_token", "unit_token"), "unit_token", "left")
        .join(hy_api_gpv, "unit_token", "left")
    )
    return _trend_columns(rows)


def _trend_columns(rows: DataFrame) -> DataFrame:
    """Pick each row's own half-year from the wide measure columns; band and flag it."""
    gpv = pick_period("batch", {b: f"{b}_GPV" for b in _LABELS})
    api = pick_period("batch", {b: f"{b}_GPV_API" for b in _LABELS})
    cb = pick_period("batch", {b: f"{b}_cb" for b in _LABELS})
    loss = pick_period("batch", {b: f"{b}_loss" for b in _LABELS})
    picked = rows.select(
        "batch",
        "unit_token",
        gpv.alias("gpv_dllr"),
        api.alias("gpv_dllr_api"),
        cb.alias("cb_dllr"),
        loss.alias("loss_dllr"),
        only_in_period("batch", HY.q1_batch, f"{_Q1}_GPV").alias(f"{_Q1}_GPV"),
        only_in_period("batch", HY.q1_batch, f"{_Q1}_cb").alias(f"{_Q1}_CB"),
        only_in_period("batch", HY.q1_batch, f"{_Q1}_loss").alias(f"{_Q1}_LOSS"),
    )
    return picked.select(
        "batch",
        "unit_token",
        "gpv_dllr",
        annualized_band("gpv_dllr", HY.periods_per_year).alias("annualized_gpv_band"),
        "gpv_dllr_api",
        "cb_dllr",
        "loss_dllr",
        f"{_Q1}_GPV",
        f"{_Q1}_CB",
        f"{_Q1}_LOSS",
        share_above("gpv_dllr_api", "gpv_dllr", C.API_SHARE_THRESHOLD).alias("api_gt_50_flag"),
    )


def build_hy_api_share_report(hy_trend: DataFrame) -> DataFrame:
    """Totals per half-year and API flag; the 2021Q1 sums are non-NULL only
    for 2021H1 rows."""
    g = hy_trend.groupBy("batch", "api_gt_50_flag").agg(
        F.count("unit_token").alias("seller_cnt"),
        money_sum("gpv_dllr"),
        money_sum("cb_dllr"),
        money_sum("loss_dllr"),
        money_sum(f"{_Q1}_GPV", "21H1_seller_21Q1_gpv"),
        money_sum(f"{_Q1}_CB", "21H1_seller_21Q1_cb"),
        money_sum(f"{_Q1}_LOSS", "21H1_seller_21Q1_loss"),
    )
    return ordered(g, "batch", "api_gt_50_flag")


def build_hy_band_report(hy_trend: DataFrame) -> DataFrame:
    """Totals per half-year and annualized band; a NULL band is its own group."""
    g = hy_trend.groupBy("batch", "annualized_gpv_band").agg(
        money_sum("gpv_dllr"),
        money_sum("cb_dllr"),
        money_sum("loss_dllr"),
        F.count("unit_token").alias("seller_cnt"),
    )
    return ordered(g, "batch", "annualized_gpv_band")


def build_hy_large_seller_report(hy_trend: DataFrame) -> DataFrame:
    """The API-share report over rows whose half-year volume (not annualized)
    is above the large-seller threshold."""
    return build_hy_api_share_report(hy_trend.where(F.col("gpv_dllr") > F.lit(HY.large_seller_dllr)))


def build_hy_band_q1_report(hy_trend: DataFrame) -> DataFrame:
    """2021Q1 volume, chargebacks and losses of 2021H1 cohort sellers with
    2021Q1 volume, grouped by their half-year band."""
    rows = hy_trend.where((F.col("batch") == F.lit(HY.q1_batch)) & F.col(f"{_Q1}_GPV").isNotNull())
    g = rows.groupBy("batch", "annualized_gpv_band").agg(
        money_sum(f"{_Q1}_GPV", "gpv_dllr"),
        money_sum(f"{_Q1}_CB", "cb_dllr"),
        money_sum(f"{_Q1}_LOSS", "loss_dllr"),
        F.count("unit_token").alias("seller_cnt"),
    )
    return ordered(g, "batch", "annualized_gpv_band")


# ------------------------------------------------------------ from inputs

def _seller_api_rows(payments: DataFrame) -> DataFrame:
    """One row per seller (NULL token included) with its API volume columns
    and the array of half-year labels it has qualifying payments in; a date
    in no half-year adds a NULL label. Both come from one grouped pass over
    the qualifying payments."""
    q = qualifying_payments(payments)
    label = period_label("payment_trx_recognized_date", HY.batches)
    present = {f"__in_{b}": F.max((label == F.lit(b)).cast("int")) for b in _LABELS}
    present["__in_none"] = F.max(label.isNull().cast("int"))
    sums = period_sums(q, "unit_token",
                       [Measure("amount_base_unit_usd", "_GPV_API", [*HY.batches, HY.q1_volume],
                                "payment_trx_recognized_date")], extra=present)
    labels = [F.when(F.col(f"__in_{b}") == 1, F.array(F.lit(b))).otherwise(F.array().cast("array<string>"))
              for b in _LABELS]
    labels.append(F.when(F.col("__in_none") == 1, F.array(F.lit(None).cast("string")))
                  .otherwise(F.array().cast("array<string>")))
    return sums.withColumn("__batches", F.concat(*labels)).drop(*present)


def trend_from_inputs(payments: DataFrame, seller_daily: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """The whole chain from the three raw inputs to the trend rows.

    Same rows as ``build_hy_trend`` over the separate stages, planned so the
    payments are read once: the cohort half-years and the API volume come
    from one grouped pass, the daily volume and chargeback sums are joined
    one row per seller, and only then is each seller exploded into its
    half-year rows. A NULL token matches no measure, as in the stage joins.
    """
    return trend_of_sellers(_seller_api_rows(payments), *seller_totals(seller_daily, chargebacks))


def seller_totals(seller_daily: DataFrame, chargebacks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per ``unit_token`` the daily volume, and the chargebacks and losses, of every half-year and of 2021Q1."""
    gpv = period_sums(seller_daily, "user_token",
                      [Measure("gpv_payment_amount_base_unit_usd", "_GPV", [*HY.batches, HY.q1_volume],
                               "payment_trx_recognized_date")])
    periods = [*HY.batches, HY.q1_chargebacks]
    cb = period_sums(chargebacks, "user_token", [
        Measure("chargeback_cents", "_cb", periods, "payment_created_at", timestamp=True),
        Measure("loss_cents", "_loss", periods, "payment_created_at", timestamp=True),
    ])
    return gpv.withColumnRenamed("user_token", "unit_token"), cb.withColumnRenamed("user_token", "unit_token")


def trend_of_sellers(sellers: DataFrame, *totals: DataFrame) -> DataFrame:
    """Trend rows of ``sellers``: one row each with its API volume columns and
    the array ``__batches`` of its half-years. ``totals`` are joined on the seller."""
    api_cols = [c for c in sellers.columns if c.endswith("_GPV_API")]
    joined = sellers.select("unit_token", "__batches",
                            *[F.when(F.col("unit_token").isNotNull(), F.col(c)).alias(c) for c in api_cols])
    for t in totals:
        joined = joined.join(t, "unit_token", "left")
    rows = joined.select(F.explode("__batches").alias("batch"), *[c for c in joined.columns if c != "__batches"])
    return _trend_columns(rows)


def hy_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_cohort(read_input(spark, data_dir, "payments"))


def hy_api_gpv(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_api_gpv(read_input(spark, data_dir, "payments"))


def hy_total_gpv(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_total_gpv(read_input(spark, data_dir, "seller_daily"), hy_cohort(spark, data_dir))


def hy_cb_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_cb_loss(read_input(spark, data_dir, "chargebacks"), hy_cohort(spark, data_dir))


def hy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_from_inputs(
        read_input(spark, data_dir, "payments"),
        read_input(spark, data_dir, "seller_daily"),
        read_input(spark, data_dir, "chargebacks"),
    )


def hy_api_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_api_share_report(hy_trend(spark, data_dir))


def hy_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_band_report(hy_trend(spark, data_dir))


def hy_large_seller_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_large_seller_report(hy_trend(spark, data_dir))


def hy_band_q1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hy_band_q1_report(hy_trend(spark, data_dir))
