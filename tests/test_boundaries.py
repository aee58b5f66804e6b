"""Boundaries of the further cuts, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sellerscope.plans import analytics as A
from sellerscope.plans import ratings as R
from sellerscope.sources import schemas
from tests.test_outlook import dispute
from tests.test_worked_example import frame

D, TS = dt.date, dt.datetime


@pytest.mark.parametrize("second,followed", [(0, 1), (1, 0)])
def test_a_loss_follows_a_flag_for_exactly_ninety_days(spark, second, followed):
    flag = frame(spark, schemas.RULE_RESULTS, [{"rule_result_id": 1, "user_token": "A", "rule_name": "r", "rule_outcome": "FLAG",
                                                "created_at_millis": 1609718400000}])  # 2021-01-04 00:00
    loss = frame(spark, schemas.CHARGEBACKS, [dispute(1, "A", TS(2021, 1, 1), TS(2021, 4, 4, 0, 0, second), 5, 5)])
    assert A.build_rule_flag_loss_followup(flag, loss).first()["followed_cnt"] == followed


def test_ties_at_the_last_rank_all_stay(spark):
    cb = [dispute(i, f"S{i}", TS(2020, 1, 1), TS(2020, 2, 1), c) for i, c in enumerate([9, 5, 5, 5, 1])]
    found = A.build_top_chargeback_sellers(frame(spark, schemas.CHARGEBACKS, cb + cb), k=2).collect()
    assert sorted((r["cb_rank"], r["user_token"]) for r in found) == [(1, "S0"), (2, "S1"), (2, "S2"), (2, "S3")]


def test_retention_has_a_row_where_no_seller_is_left(spark):
    cohort = spark.createDataFrame([("A", "2019H1"), ("A", "2020H1"), ("B", "2019H1"), (None, "2019H1")], "unit_token string, batch string")
    found = A.build_cohort_retention(cohort, ("2019H1", "2019H2", "2020H1")).orderBy("batch").collect()
    assert [tuple(r) for r in found] == [("2019H1", "2019H1", 2, 2, 1.0), ("2019H1", "2019H2", 2, 0, 0.0), ("2019H1", "2020H1", 2, 1, 0.5)]


def test_latest_snapshot_counts_even_if_its_exposure_is_missing(spark):
    trend = spark.createDataFrame([("2021Q1", "A")], "batch string, unit_token string")
    snapshots = frame(spark, schemas.EXPOSURE_SNAPSHOTS, [
        {"user_token": "A", "cohort_date": D(2021, 3, 22), "non_delivery_exposure": Decimal(5)}, {"user_token": "A", "cohort_date": D(2021, 3, 29)},
        {"user_token": "A", "cohort_date": D(2021, 4, 5), "non_delivery_exposure": Decimal(9)}])
    assert tuple(A.build_exposure_asof_period_end(trend, snapshots).first()) == ("2021Q1", "A", D(2021, 3, 29), None, 2)


def test_rating_mix_without_transitions(spark):
    found = R.build_rating_steady_state(frame(spark, schemas.RISK_REVIEWS, [])).collect()
    assert [(r["sqrr"], r["transition_cnt"], round(r["share"], 9)) for r in found] == [(i, 0, 0.2) for i in range(1, 6)]
