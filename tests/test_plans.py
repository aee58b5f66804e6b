"""Physical-plan checks on the shipped reports.

At scale the plan matters as much as the rows: these tests read Spark's
formatted plan and require that the core reports run without Python UDFs or
Cartesian products, that the payment and rule-time filters reach the Parquet
scans, that scans read only the columns they use, and that the trend reports
read the large payments table once.
"""

from __future__ import annotations

import os
import re

import pytest

from sellerscope.plans import analytics as A
from sellerscope.plans import halfyear as H
from sellerscope.plans import quarter as Q

CORE = {
    "hy_trend": H.hy_trend,
    "hy_api_share_report": H.hy_api_share_report,
    "hy_band_report": H.hy_band_report,
    "hy_large_seller_report": H.hy_large_seller_report,
    "hy_band_q1_report": H.hy_band_q1_report,
    "qtr_trend": Q.qtr_trend,
    "qtr_exposure_union": Q.qtr_exposure_union,
    "qtr_rated_sellers": Q.qtr_rated_sellers,
    "qtr_risk_rate_report": Q.qtr_risk_rate_report,
    "qtr_rule_volume_report": Q.qtr_rule_volume_report,
    "qtr_large_rule_volume_report": Q.qtr_large_rule_volume_report,
    "qtr_rating_report": Q.qtr_rating_report,
}

# Plan nodes that mean row-at-a-time or Arrow Python evaluation, or a join
# that pairs every row with every row.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

PAYMENT_FILTERS = (
    "EqualTo(currency_code,USD)",
    "EqualTo(is_gpv,1)",
    "StringContains(product_name,API)",
    "GreaterThanOrEqual(payment_trx_recognized_date,2019-01-01)",
    "LessThanOrEqual(payment_trx_recognized_date,2021-06-30)",
)

RULE_FILTERS = (
    "GreaterThanOrEqual(created_at_millis,1609459200000)",
    "LessThanOrEqual(created_at_millis,1617148800000)",
)


def plan_text(df) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans(text: str) -> list[dict[str, str]]:
    """The Parquet scan nodes of a formatted plan: table name, pushed filters
    and read schema of each."""
    out = []
    for block in re.split(r"\n(?=\(\d+\) )", text):
        if not re.match(r"\(\d+\) Scan parquet", block):
            continue
        loc = re.search(r"Location: \S+ \[([^\]]+)\]", block)
        table = os.path.basename(loc.group(1).rstrip("/")).removesuffix(".parquet") if loc else ""
        pushed = re.search(r"PushedFilters: \[(.*)\]", block)
        schema = re.search(r"ReadSchema: struct<(.*)>", block)
        out.append({"table": table, "pushed": pushed.group(1) if pushed else "",
                    "columns": [c.split(":")[0] for c in re.split(r",(?![^<]*>)", schema.group(1))]
                    if schema else []})
    return out


@pytest.fixture(scope="module")
def data_dir(root):
    return os.path.join(root, "sf0.01")


@pytest.mark.parametrize("name", sorted(CORE))
def test_no_python_or_cartesian_nodes(spark, data_dir, name):
    text = plan_text(CORE[name](spark, data_dir))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans a {node}"


@pytest.mark.parametrize("name", ["hy_trend", "qtr_trend", "qtr_rated_sellers"])
def test_payment_filters_reach_the_scan(spark, data_dir, name):
    found = [s for s in scans(plan_text(CORE[name](spark, data_dir))) if s["table"] == "payments"]
    assert found, "no payments scan"
    for s in found:
        for f in PAYMENT_FILTERS:
            assert f in s["pushed"], f"{f} not pushed in {name}"
        # Only the columns the cohort and volume sums use are read.
        assert set(s["columns"]) <= {"unit_token", "payment_trx_recognized_date", "currency_code", "is_gpv",
                                     "product_name", "amount_base_unit_usd"}


@pytest.mark.parametrize("name", ["qtr_rule_volume_report", "qtr_large_rule_volume_report"])
def test_rule_time_filter_reaches_the_scan(spark, data_dir, name):
    found = [s for s in scans(plan_text(CORE[name](spark, data_dir))) if s["table"] == "rule_results"]
    assert found, "no rule_results scan"
    for s in found:
        for f in RULE_FILTERS:
            assert f in s["pushed"], f"{f} not pushed in {name}"
        assert set(s["columns"]) <= {"user_token", "created_at_millis"}


@pytest.mark.parametrize("name", ["hy_trend", "hy_band_report", "qtr_trend", "qtr_rating_report"])
def test_trend_reads_each_fact_table_once(spark, data_dir, name):
    tables = [s["table"] for s in scans(plan_text(CORE[name](spark, data_dir)))]
    for t in ("payments", "seller_daily", "chargebacks"):
        assert tables.count(t) == 1, f"{name} scans {t} {tables.count(t)} times"


def test_every_scan_prunes_columns(spark, data_dir):
    """No core report reads a whole wide input when it needs a few columns."""
    wide = {"payments": {"payment_id", "payment_created_at"},
            "chargebacks": {"chargeback_id", "payment_id", "chargeback_created_at"}}
    for name, fn in CORE.items():
        for s in scans(plan_text(fn(spark, data_dir))):
            unused = wide.get(s["table"], set())
            assert not unused & set(s["columns"]), f"{name} reads {unused & set(s['columns'])} of {s['table']}"


@pytest.mark.parametrize("fn", [A.cohort_retention, A.seller_monthly_volume, A.quarterly_trend_all_quarters, Q.qtr_rated_2021_sellers])
def test_payments_are_read_once(spark, data_dir, fn):
    assert [s["table"] for s in scans(plan_text(fn(spark, data_dir)))].count("payments") == 1


@pytest.mark.parametrize("fn", [ A.chargeback_rate_by_product,
                                A.recognition_lag_profile])
def test_copies_are_dropped_by_hashing(spark, data_dir, fn):
    assert "SortAggregate" not in plan_text(fn(spark, data_dir))


@pytest.mark.parametrize("fn", [A.loss_by_reason, A.top_chargeback_sellers])
def test_dispute_dates_reach_the_scan(spark, data_dir, fn):
    for s in scans(plan_text(fn(spark, data_dir))):
        assert "GreaterThanOrEqual(payment_created_at" in s["pushed"] and "LessThan(payment_created_at" in s["pushed"]
