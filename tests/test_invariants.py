"""Relations that must hold between the stages and reports of both analyses,
on the generated tables and on the small set with NULLs and repeated keys.

They catch mistakes the row-by-row SQL comparison can share with the SQL:
a trend row per cohort row, reports that split the same totals two ways,
exposure rows drawn only from the trend, and the rating join only adding
rows. The results must also not depend on the session time zone.
"""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from sellerscope.plans import analytics as A
from sellerscope.plans import halfyear as H
from sellerscope.plans import quarter as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(root, request):
    return os.path.join(root, request.param)


def keyed(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def per_batch_totals(df, measures):
    """Per batch, each measure summed over the report's groups, NULL as 0."""
    out: dict = {}
    for r in df.collect():
        acc = out.setdefault(r["batch"], [Decimal(0)] * len(measures))
        for i, m in enumerate(measures):
            acc[i] += Decimal(r[m] or 0)
    return out


def test_half_year_trend_has_one_row_per_cohort_row(spark, data_dir):
    cohort = keyed(H.hy_cohort(spark, data_dir), "batch", "unit_token")
    trend = keyed(H.hy_trend(spark, data_dir), "batch", "unit_token")
    assert trend == cohort


def test_half_year_reports_split_the_same_totals(spark, data_dir):
    measures = ["seller_cnt", "gpv_dllr", "cb_dllr", "loss_dllr"]
    share = per_batch_totals(H.hy_api_share_report(spark, data_dir), measures)
    band = per_batch_totals(H.hy_band_report(spark, data_dir), measures)
    assert share == band
    assert share, "no half-year rows"


def test_quarter_trend_rows_are_labelled_cohort_rows(spark, data_dir):
    cohort = keyed(Q.qtr_cohort(spark, data_dir).where("batch IS NOT NULL"), "batch", "unit_token")
    trend = keyed(Q.qtr_trend(spark, data_dir), "batch", "unit_token")
    assert trend == cohort


def test_exposure_rows_come_from_the_trend(spark, data_dir):
    trend = set(keyed(Q.qtr_trend(spark, data_dir), "batch", "unit_token"))
    union = keyed(Q.qtr_exposure_union(spark, data_dir), "batch", "unit_token")
    assert set(union) <= trend


def test_rating_join_only_adds_rows(spark, data_dir):
    union = Q.qtr_exposure_union(spark, data_dir)
    rated = Q.qtr_rated_sellers(spark, data_dir)
    assert rated.count() >= union.count()
    assert set(keyed(rated, "batch", "unit_token")) == set(keyed(union, "batch", "unit_token"))


def test_quarter_rate_reports_split_the_same_totals(spark, data_dir):
    measures = ["gpv_dllr", "cb_dllr", "loss_dllr", "presale_dllr"]
    by_band = per_batch_totals(Q.qtr_risk_rate_report(spark, data_dir), measures)
    by_rating = per_batch_totals(Q.qtr_rating_rate_report(spark, data_dir), measures)
    assert by_band == by_rating


ZONE_CHECKED = {
    "hy_trend": H.hy_trend,
    "qtr_rated_sellers": Q.qtr_rated_sellers,
    "qtr_rule_volume_report": Q.qtr_rule_volume_report,
    "rating_asof_period_end": A.rating_asof_period_end,
    "rule_flag_loss_followup": A.rule_flag_loss_followup,
    "weekly_rule_sellers": A.weekly_rule_sellers,
    "chargeback_maturity": A.chargeback_maturity,
}


@pytest.mark.parametrize("fn", list(ZONE_CHECKED.values()), ids=list(ZONE_CHECKED))
def test_session_time_zone_changes_nothing(spark, data_dir, fn):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = Counter(tuple(r) for r in fn(spark, data_dir).collect())
        spark.conf.set(key, "Pacific/Kiritimati")
        east = Counter(tuple(r) for r in fn(spark, data_dir).collect())
        spark.conf.set(key, "America/Los_Angeles")
        west = Counter(tuple(r) for r in fn(spark, data_dir).collect())
    finally:
        spark.conf.set(key, before)
    assert utc == east == west
