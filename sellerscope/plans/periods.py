"""The API seller analysis for any periods, from and to any tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.functions.expressions import annualized_band, in_period, share_above
from sellerscope.operators.core import Measure, money_sum, ordered, period_sums, qualifying_payments
from sellerscope.session import job_dir
from sellerscope.sources.tables import Publisher, read_inputs

_MEASURES = {"gpv_dllr": "_gpv", "gpv_dllr_api": "_api", "cb_dllr": "_cb", "loss_dllr": "_loss"}


def build_period_trend(payments: DataFrame, seller_daily: DataFrame, chargebacks: DataFrame,
                       periods: Sequence[C.ScaledPeriod]) -> DataFrame:
    """One row per period and seller with a qualifying payment in it.

    Periods may differ in length and overlap; their labels must differ. Every
    input is read once and summed to one row per seller before the joins.
    Volume counts to the end of a period's last day, chargebacks to its start.
    """
    if len({p.label for p in periods}) < len(periods):
        raise ValueError("two periods have the same label")
    day = "payment_trx_recognized_date"
    span = C.Period("span", min(p.start for p in periods), max(p.end for p in periods))
    in_any = reduce(lambda a, b: a | b, [in_period(day, p) for p in periods])
    present = {f"{p.label}_in": F.max(in_period(day, p).cast("int")) for p in periods}
    api = period_sums(qualifying_payments(payments, span=span).where(in_any), "unit_token",
                      [Measure("amount_base_unit_usd", "_api", periods, day)], extra=present)
    gpv = period_sums(seller_daily, "user_token", [Measure("gpv_payment_amount_base_unit_usd", "_gpv", periods, day)])
    cb = period_sums(chargebacks, "user_token", [
        Measure("chargeback_cents", "_cb", periods, "payment_created_at", timestamp=True),
        Measure("loss_cents", "_loss", periods, "payment_created_at", timestamp=True)])
    rows = api
    for sums in (gpv, cb):
        rows = rows.join(sums.withColumnRenamed("user_token", "unit_token"), "unit_token", "left")
    own = F.array(*[F.when(F.col(f"`{p.label}_in`") == 1, F.struct(
        F.lit(p.label).alias("batch"), F.lit(p.per_year).alias("per_year"),
        *[F.col(f"`{p.label}{suffix}`").alias(m) for m, suffix in _MEASURES.items()])) for p in periods])
    rows = rows.select("unit_token", F.inline(F.array_compact(own)))
    rows = rows.withColumn("gpv_dllr_api", F.when(F.col("unit_token").isNotNull(), F.col("gpv_dllr_api")))
    return rows.select(
        "batch", "unit_token", "gpv_dllr", annualized_band("gpv_dllr", F.col("per_year")).alias("annualized_gpv_band"),
        "gpv_dllr_api", "cb_dllr", "loss_dllr",
        share_above("gpv_dllr_api", "gpv_dllr", C.API_SHARE_THRESHOLD).alias("api_gt_50_flag"))


def period_report(trend: DataFrame, by: str) -> DataFrame:
    """Sellers and totals of volume, chargebacks and losses per period and ``by``."""
    totals = [money_sum(c) for c in ("gpv_dllr", "cb_dllr", "loss_dllr")]
    return ordered(trend.groupBy("batch", by).agg(F.count("unit_token").alias("seller_cnt"), *totals), "batch", by)


def run_period_job(spark: SparkSession, inputs: str | Mapping[str, str], outputs: Mapping[str, str],
                   periods: Sequence[C.ScaledPeriod]) -> DataFrame:
    """Write the trend and both reports and return the trend.

    ``inputs`` is a folder or maps payments, seller_daily and chargebacks to paths
    or catalog tables; ``outputs`` maps trend, api_share_report and band_report
    in the same way. Results replace earlier ones together, once all are written.
    """
    i = read_inputs(spark, inputs, ["payments", "seller_daily", "chargebacks"])
    p = Publisher(spark)
    trend = p.write(outputs["trend"], build_period_trend(i["payments"], i["seller_daily"], i["chargebacks"], periods))
    p.write(outputs["api_share_report"], period_report(trend, "api_gt_50_flag"))
    p.write(outputs["band_report"], period_report(trend, "annualized_gpv_band"))
    p.publish()
    return trend


def period_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis for 2019, 2020, the first half and the first quarter of 2021, published in the shared folder."""
    out = job_dir(spark, "period_risk_job", data_dir)
    names = ("trend", "api_share_report", "band_report")
    return run_period_job(spark, data_dir, {n: f"{out}/{n}" for n in names}, C.MIXED_PERIODS)
