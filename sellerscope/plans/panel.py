"""What was known about a seller by the end of a week.

Every fact counts in the week in which it became known, so features taken from
here for a past week never change when later facts arrive.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.config import Period
from sellerscope.functions.expressions import millis_to_date, rating_ordinal, to_dollars, week_start
from sellerscope.operators.core import qualifying_payments
from sellerscope.sources.schemas import INPUTS
from sellerscope.sources.tables import read_input

ANY_DATE = Period("any", dt.date(1000, 1, 1), dt.date(9999, 12, 31))
WEEKS = 13
_COUNTS = ("gpv_cents", "api_cents", "cb_cnt", "cb_cents", "flag_cnt")
_LATEST = ("snapshot", "review")


def weekly_facts(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per seller and Monday week with any fact: sums of the week, its
    latest exposure snapshot and its latest review time, each with its greatest value."""
    def per_week(rows: DataFrame, seller: str, day: Column, *aggs: Column) -> DataFrame:
        keyed = rows.withColumns({"__seller": F.col(seller), "__week": week_start(day)})
        return keyed.where("__seller is not null and __week is not null").groupBy(
            F.col("__seller").alias("user_token"), F.col("__week").alias("week_start")).agg(*aggs)

    day = F.col("payment_trx_recognized_date")
    cb = inputs["chargebacks"].select("chargeback_id", "user_token", "chargeback_created_at", "chargeback_cents").distinct()
    flags = inputs["rule_results"].where(F.col("rule_outcome") == "FLAG")
    snapshots = inputs["exposure_snapshots"].select("user_token", "cohort_date", "non_delivery_exposure")
    reviews = inputs["risk_reviews"].select("user_token", "updated_at", rating_ordinal("credit_risk_rating").alias("sqrr"))
    parts = [
        per_week(inputs["seller_daily"], "user_token", day, F.sum("gpv_payment_amount_base_unit_usd").alias("gpv_cents")),
        per_week(qualifying_payments(inputs["payments"], span=ANY_DATE), "unit_token", day,
                 F.sum("amount_base_unit_usd").alias("api_cents")),
        per_week(cb, "user_token", F.to_date("chargeback_created_at"), F.count(F.lit(1)).alias("cb_cnt"),
                 F.sum("chargeback_cents").alias("cb_cents")),
        per_week(flags, "user_token", millis_to_date("created_at_millis"), F.count(F.lit(1)).alias("flag_cnt")),
        per_week(snapshots, "user_token", F.col("cohort_date"),
                 F.max(F.struct("cohort_date", "non_delivery_exposure")).alias("snapshot")),
        per_week(reviews, "user_token", F.to_date("updated_at"), F.max(F.struct("updated_at", "sqrr")).alias("review")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("user_token", "week_start").agg(
        *[F.sum(c).alias(c) for c in _COUNTS], *[F.max(c).alias(c) for c in _LATEST])


def known_by_week(points: DataFrame, facts: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """``points`` (distinct user_token, week_start) with the sums of that week and the ``weeks - 1``
    before it, 0 where nothing counts, and the latest exposure and rating so far.

    A seller's window holds at most two rows per week, whatever its volume.
    """
    rows = facts.withColumn("__point", F.lit(False)).unionByName(
        points.select("user_token", "week_start", F.lit(True).alias("__point")), allowMissingColumns=True)
    number = F.datediff("week_start", F.lit(dt.date(1970, 1, 5))) / 7
    by_week = Window.partitionBy("user_token").orderBy(number.cast("int"))
    recent, so_far = by_week.rangeBetween(1 - weeks, 0), by_week.rangeBetween(Window.unboundedPreceding, 0)
    found = rows.select(
        "user_token", "week_start", "__point",
        *[F.coalesce(F.sum(c).over(recent), F.lit(0)).alias(c) for c in _COUNTS],
        F.max("snapshot").over(so_far)["non_delivery_exposure"].alias("presale_dllr"),
        F.max("review").over(so_far)["sqrr"].alias("sqrr"))
    return found.where("__point").drop("__point")


def build_seller_week_panel(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per API seller and week, from the week of its first API payment to the last week of payments."""
    day = F.col("payment_trx_recognized_date")
    last = inputs["payments"].select(week_start(F.max(day))).scalar()
    first = qualifying_payments(inputs["payments"], span=ANY_DATE).where("unit_token is not null").groupBy(
        F.col("unit_token").alias("user_token")).agg(week_start(F.min(day)).alias("first"))
    points = first.select("user_token", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week_start"))
    return known_by_week(points, weekly_facts(inputs)).select(
        "user_token", "week_start", to_dollars("gpv_cents").alias("gpv_13w_dllr"), F.col("cb_cnt").alias("cb_13w_cnt"),
        to_dollars("cb_cents").alias("cb_13w_dllr"), F.col("flag_cnt").alias("flag_13w_cnt"), "presale_dllr", "sqrr")


def seller_week_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_seller_week_panel({n: read_input(spark, data_dir, n) for n in INPUTS})
