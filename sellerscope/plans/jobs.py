"""End-to-end jobs that write every stage and report as a table.

Each job validates its inputs against the declared schemas before anything
is written, then builds the stages in dependency order. Every stage is
written to a new version of ``<out_dir>/<stage>`` and read back for the
stages that depend on it, which cuts the lineage at each table and lets the
reports share one computation of the trend. Readers see the new tables, all at
once, when the last one is complete; read them with
:func:`sellerscope.sources.tables.published`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerscope.plans import halfyear as H
from sellerscope.plans import quarter as Q
from sellerscope.session import job_dir
from sellerscope.sources.tables import Publisher, read_inputs

HALF_YEAR_TABLES = ("hy_cohort", "hy_api_gpv", "hy_total_gpv", "hy_cb_loss", "hy_trend",
                    "hy_api_share_report", "hy_band_report")
QUARTER_TABLES = ("qtr_cohort", "qtr_total_gpv", "qtr_cb_loss", "qtr_trend", "qtr_exposure_2021",
                  "qtr_exposure_2019", "qtr_exposure_union", "qtr_rated_sellers", "qtr_risk_rate_report",
                  "qtr_rule_volume_report", "qtr_rating_report")


def run_halfyear_job(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Write the five half-year stages and both reports; return the trend.
    ``source`` is the folder of the inputs or maps their names to tables."""
    i = read_inputs(spark, source, ["payments", "seller_daily", "chargebacks"])
    p = Publisher(spark)
    put = lambda name, df: p.write(f"{out_dir}/{name}", df)
    hc = put("hy_cohort", H.build_hy_cohort(i["payments"]))
    api = put("hy_api_gpv", H.build_hy_api_gpv(i["payments"]))
    gpv = put("hy_total_gpv", H.build_hy_total_gpv(i["seller_daily"], hc))
    cb = put("hy_cb_loss", H.build_hy_cb_loss(i["chargebacks"], hc))
    trend = put("hy_trend", H.build_hy_trend(hc, gpv, cb, api))
    put("hy_api_share_report", H.build_hy_api_share_report(trend))
    put("hy_band_report", H.build_hy_band_report(trend))
    p.publish()
    return trend


def run_quarter_job(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Write the eight quarter stages and three reports; return the rated rows.
    ``source`` is the folder of the inputs or maps their names to tables."""
    i = read_inputs(spark, source, ["payments", "seller_daily", "chargebacks", "exposure_snapshots",
                                    "risk_reviews", "rule_results"])
    p = Publisher(spark)
    put = lambda name, df: p.write(f"{out_dir}/{name}", df)
    qc = put("qtr_cohort", Q.build_qtr_cohort(i["payments"]))
    gpv = put("qtr_total_gpv", Q.build_qtr_total_gpv(i["seller_daily"], qc))
    cb = put("qtr_cb_loss", Q.build_qtr_cb_loss(i["chargebacks"], qc))
    trend = put("qtr_trend", Q.build_qtr_trend(qc, gpv, cb))
    snaps = i["exposure_snapshots"]
    put("qtr_exposure_2021", Q.build_qtr_exposure(trend, snaps, ["2021Q1"]))
    put("qtr_exposure_2019", Q.build_qtr_exposure(trend, snaps, ["2019Q1"]))
    union = put("qtr_exposure_union", Q.build_qtr_exposure_union(trend, snaps))
    rated = put("qtr_rated_sellers", Q.build_qtr_rated_sellers(union, i["risk_reviews"]))
    put("qtr_risk_rate_report", Q.build_qtr_risk_rate_report(rated))
    put("qtr_rule_volume_report", Q.build_qtr_rule_volume_report(rated, i["rule_results"]))
    put("qtr_rating_report", Q.build_qtr_rating_report(rated))
    p.publish()
    return rated


def halfyear_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half-year job writing under the session's shared checkpoint folder."""
    return run_halfyear_job(spark, data_dir, job_dir(spark, "halfyear_risk_job", data_dir))


def quarter_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter job writing under the session's shared checkpoint folder."""
    return run_quarter_job(spark, data_dir, job_dir(spark, "quarter_risk_job", data_dir))
