"""Further cuts of the seller risk data built on the same operators.

Product mix, dispute reasons and maturity, top disputed sellers, cohort
retention and band moves, monthly volume and API share, rule activity, the
quarter trend over every quarter, as-of-quarter-end exposure and ratings,
quantiles, heavy hitters and a reproducible stratified sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.functions.expressions import (
    MONEY,
    half_year_label,
    in_period,
    midnight,
    millis_to_date,
    millis_to_timestamp,
    quarter_label,
    rating_ordinal,
    ratio_bps,
    safe_ratio,
    to_dollars,
    week_start,
)
from sellerscope.operators.core import (
    Measure,
    cohort,
    latest_per_key,
    money_sum,
    ordered,
    period_sums,
    qualifying_payments,
)
from sellerscope.plans import halfyear as H
from sellerscope.plans import quarter as Q
from sellerscope.sources.tables import read_input

HALF_LABELS = [p.label for p in C.HALF_YEAR.batches]
_WINDOW = C.HALF_YEAR.batches[0].start, C.HALF_YEAR.batches[-1].end


def _read(spark, data_dir, name):
    return read_input(spark, data_dir, name)


# ------------------------------------------------------------ payments

def build_qualifying_payments(payments: DataFrame) -> DataFrame:
    """Qualifying API payments with the amount in exact dollars; repeats kept."""
    q = qualifying_payments(payments)
    return q.select(
        "payment_id", "unit_token", "payment_trx_recognized_date", "product_name",
        to_dollars("amount_base_unit_usd").cast("decimal(22,2)").alias("amount_dllr"),
    )


def build_api_product_mix(payments: DataFrame) -> DataFrame:
    """Qualifying rows, distinct sellers and volume per half-year and exact
    product name."""
    q = qualifying_payments(payments).withColumn("batch", half_year_label("payment_trx_recognized_date"))
    g = q.groupBy("batch", "product_name").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("unit_token").alias("seller_cnt"),
        F.sum("amount_base_unit_usd").alias("cents"),
    )
    return g.select("batch", "product_name", "payment_rows", "seller_cnt", to_dollars("cents").alias("gpv_dllr"))


def build_first_api_month_counts(payments: DataFrame) -> DataFrame:
    """New API sellers per month of their first qualifying payment, with their
    API volume in that month. Payments are first summed per seller and month
    (absorbing hot sellers), then each seller keeps its earliest month."""
    q = qualifying_payments(payments).where(F.col("unit_token").isNotNull())
    monthly = q.groupBy("unit_token", F.trunc("payment_trx_recognized_date", "month").alias("month")).agg(
        F.sum("amount_base_unit_usd").alias("cents"))
    first = monthly.groupBy("unit_token").agg(
        F.min("month").alias("month"), F.min_by("cents", "month").alias("cents"))
    g = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_seller_cnt"), F.sum("cents").alias("cents"))
    return g.select("month", "new_seller_cnt", to_dollars("cents").alias("first_month_api_dllr"))


def build_payment_heavy_hitters(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers (a NULL token counted as one) holding at least ``min_share`` of
    all payment rows, with their exact share. Counts are partially aggregated
    per task, and the total is a scalar subquery, so nothing is collected."""
    counts = payments.groupBy("unit_token").agg(F.count(F.lit(1)).alias("n"))
    total = payments.select(F.count(F.lit(1)).cast("double")).scalar()
    share = counts.select("unit_token", (F.col("n") / total).alias("est_share"))
    return share.where(F.col("est_share") >= F.lit(min_share))


def build_recognition_lag_profile(payments: DataFrame) -> DataFrame:
    """Payments and amounts by days between creation and recognition."""
    p = payments.select(
        "payment_id",
        F.datediff("payment_trx_recognized_date", F.to_date("payment_created_at")).alias("lag_days"),
        "amount_base_unit_usd").distinct()
    return p.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("payment_cnt"), F.sum("amount_base_unit_usd").alias("amount_cents"))


# ---------------------------------------------------------- chargebacks

def _cb_half_years(chargebacks: DataFrame) -> DataFrame:
    """Each dispute of the half-years once; rows with one chargeback_id are copies.
    The bounds are on the stored column, so they reach the scan."""
    t = F.col("payment_created_at")
    cb = chargebacks.where((t >= midnight(_WINDOW[0])) & (t < midnight(_WINDOW[1] + dt.timedelta(days=1))))
    return cb.select("chargeback_id", "user_token", "reason_code", "chargeback_cents", "loss_cents",
                     half_year_label(F.to_date(t)).alias("batch")).distinct()


def build_loss_by_reason(chargebacks: DataFrame) -> DataFrame:
    """Disputes, dollars, losses, wins and unknown outcomes per half-year of
    the disputed payment and reason code."""
    g = _cb_half_years(chargebacks).groupBy("batch", "reason_code").agg(
        F.count(F.lit(1)).alias("cb_cnt"),
        F.sum("chargeback_cents").alias("cb"),
        F.sum("loss_cents").alias("loss"),
        F.count(F.when(F.col("loss_cents") == 0, 1)).alias("won_cnt"),
        F.count(F.when(F.col("loss_cents").isNull(), 1)).alias("unknown_cnt"),
    )
    return g.select("batch", "reason_code", "cb_cnt", to_dollars("cb").alias("cb_dllr"),
                    to_dollars("loss").alias("loss_dllr"), "won_cnt", "unknown_cnt")


def build_chargeback_maturity(chargebacks: DataFrame, horizons=(30, 60, 90, 180)) -> DataFrame:
    """Per payment month, chargeback dollars that arrived within each horizon
    of days (multiples of 24 hours) after the payment, and in total."""
    cb = chargebacks.select("chargeback_id", "payment_created_at", "chargeback_created_at",
                            "chargeback_cents").distinct()
    aggs = [F.count(F.lit(1)).alias("cb_cnt")]
    for h in horizons:
        within = F.col("chargeback_created_at") <= F.col("payment_created_at") + F.expr(f"INTERVAL {h} DAYS")
        aggs.append(F.sum(F.when(within, F.col("chargeback_cents")).otherwise(0)).alias(f"c{h}"))
    aggs.append(F.sum(F.coalesce("chargeback_cents", F.lit(0))).alias("call"))
    g = cb.groupBy(F.trunc(F.to_date("payment_created_at"), "month").alias("payment_month")).agg(*aggs)
    return g.select("payment_month", "cb_cnt", *[to_dollars(f"c{h}").alias(f"cb_dllr_{h}d") for h in horizons],
                    to_dollars("call").alias("cb_dllr_all"))


def build_top_chargeback_sellers(chargebacks: DataFrame, k: int = 100) -> DataFrame:
    """Sellers ranked by chargeback dollars within each half-year; ranks up to
    ``k`` are kept, ties at the cut included. The rank filter lets Spark keep
    a partial top-k per task before the shuffle, so no task sorts a whole
    half-year."""
    per = _cb_half_years(chargebacks).groupBy("batch", "user_token").agg(
        F.sum("chargeback_cents").alias("cb"), F.sum("loss_cents").alias("loss"))
    per = per.select("batch", "user_token", to_dollars("cb").alias("cb_dllr"), to_dollars("loss").alias("loss_dllr"))
    w = Window.partitionBy("batch").orderBy(F.desc_nulls_last("cb_dllr"))
    ranked = per.withColumn("cb_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("cb_rank") <= k)


def build_chargeback_rate_by_product(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Volume, matched disputes and their rate per product and half-year, each
    payment and each dispute counted once."""
    p = payments.where(
        (F.col("currency_code") == F.lit(C.QUALIFYING_CURRENCY)) & (F.col("is_gpv") == 1)
        & F.col("product_name").isNotNull()
        & in_period("payment_trx_recognized_date", C.Period("w", *_WINDOW))
    ).select("payment_id", "product_name", half_year_label("payment_trx_recognized_date").alias("batch"),
             "amount_base_unit_usd")
    p = p.distinct()
    cb = chargebacks.select("chargeback_id", "payment_id", "chargeback_cents", "loss_cents").distinct()
    per_payment = cb.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("chargeback_cents").alias("cb"), F.sum("loss_cents").alias("loss"))
    j = p.join(per_payment, "payment_id", "left")
    g = j.groupBy("product_name", "batch").agg(
        F.sum("amount_base_unit_usd").alias("gpv"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("cb_cnt"),
        F.coalesce(F.sum("cb"), F.lit(0)).alias("cb"),
        F.coalesce(F.sum("loss"), F.lit(0)).alias("loss"),
    )
    g = g.select("product_name", "batch", to_dollars("gpv").alias("gpv_dllr"), "cb_cnt",
                 to_dollars("cb").alias("cb_dllr"), to_dollars("loss").alias("loss_dllr"))
    return g.withColumn("cb_rate_bps", F.when(F.col("gpv_dllr") > 0, ratio_bps("cb_dllr", "gpv_dllr")))


# ----------------------------------------------------- half-year cohorts

def build_cohort_retention(hy_cohort: DataFrame, labels=tuple(HALF_LABELS)) -> DataFrame:
    """Sellers of each first API half-year still active in each later one.
    Each seller is one row with its half-years, so the cohort is computed once."""
    sellers = hy_cohort.where(F.col("unit_token").isNotNull()).groupBy("unit_token").agg(
        F.collect_set("batch").alias("batches"))
    g = sellers.groupBy(F.array_min("batches").alias("first_batch")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.count_if(F.array_contains("batches", b)).alias(f"__{b}") for b in labels])
    active = F.explode(F.array(*[F.struct(F.lit(b).alias("batch"), F.col(f"__{b}").alias("seller_cnt")) for b in labels]))
    return g.select("first_batch", "cohort_size", active.alias("__a")).where(
        F.col("__a.batch") >= F.col("first_batch")).select(
        "first_batch", "__a.batch", "cohort_size", "__a.seller_cnt",
        (F.col("__a.seller_cnt") / F.col("cohort_size")).alias("retention"))


def build_band_migration(hy_trend: DataFrame, labels=tuple(HALF_LABELS)) -> DataFrame:
    """Sellers moving from one band to another between consecutive half-years."""
    t = hy_trend.where(F.col("unit_token").isNotNull()).select("unit_token", "batch", "annualized_gpv_band")
    nxt = None
    for a, b in zip(labels, labels[1:]):
        cond = F.col("batch") == F.lit(a)
        nxt = F.when(cond, F.lit(b)) if nxt is None else nxt.when(cond, F.lit(b))
    src = t.select("unit_token", F.col("batch").alias("from_batch"), nxt.alias("to_batch"),
                   F.col("annualized_gpv_band").alias("from_band"))
    dst = t.select("unit_token", F.col("batch").alias("to_batch"), F.col("annualized_gpv_band").alias("to_band"))
    pairs = src.join(dst, ["unit_token", "to_batch"], "inner")
    return pairs.groupBy("from_batch", "to_batch", "from_band", "to_band").agg(
        F.count(F.lit(1)).alias("seller_cnt"))


def build_api_share_histogram(hy_trend: DataFrame) -> DataFrame:
    """Cohort rows per half-year by API share decile, 'below_0', 'above_1' or
    'none'. Deciles come from exact decimal comparisons, not a rounded ratio."""
    api, gpv = F.col("gpv_dllr_api"), F.col("gpv_dllr")
    bucket = F.when(gpv.isNull() | (gpv <= 0) | api.isNull(), F.lit("none"))
    bucket = bucket.when(api < 0, F.lit("below_0")).when(api > gpv, F.lit("above_1"))
    for k in range(10, 0, -1):
        bucket = bucket.when(api * 10 >= gpv * k, F.lit(str(k)))
    bucket = bucket.otherwise(F.lit("0"))
    t = hy_trend.where(F.col("unit_token").isNotNull())
    return t.groupBy("batch", bucket.alias("share_bucket")).agg(F.count(F.lit(1)).alias("seller_cnt"))


def build_halfyear_rate_report(hy_trend: DataFrame) -> DataFrame:
    """The band report with distinct sellers and rates in basis points."""
    g = hy_trend.groupBy("batch", "annualized_gpv_band").agg(
        money_sum("gpv_dllr"), money_sum("cb_dllr"), money_sum("loss_dllr"),
        F.count_distinct("unit_token").alias("seller_cnt"))
    g = g.withColumn("cb_rate", ratio_bps("cb_dllr", "gpv_dllr")).withColumn(
        "loss_rate", ratio_bps("loss_dllr", "gpv_dllr"))
    return ordered(g, "batch", "annualized_gpv_band")


def build_gpv_quantiles_by_batch(hy_trend: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cohort volume per
    half-year (a mergeable sketch per task; rank error about n / accuracy)."""
    t = hy_trend.where(F.col("unit_token").isNotNull() & F.col("gpv_dllr").isNotNull())
    g = t.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("gpv_dllr", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("batch", "n_values", *[F.col("q")[i].cast(MONEY).alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])])


def build_seller_stratified_sample(hy_trend: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample of trend rows: a row is kept when a seeded hash of its
    (batch, unit_token) falls below ``fraction``, so the same seed returns the
    same rows and each stratum keeps about ``fraction`` of its rows."""
    u = F.pmod(F.xxhash64(F.lit(seed), "batch", "unit_token"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = hy_trend.where(u < F.lit(fraction))
    return kept.select("batch", "unit_token", "gpv_dllr", "annualized_gpv_band", "cb_dllr", "loss_dllr",
                       "api_gt_50_flag", F.lit(1.0 / fraction).alias("weight"))


def build_seller_monthly_volume(payments: DataFrame, seller_daily: DataFrame) -> DataFrame:
    """Monthly total and API volume of half-year cohort sellers, January 2019
    to June 2021, with the API share."""
    span = C.Period("w", *_WINDOW)
    q = qualifying_payments(payments).where(F.col("unit_token").isNotNull())
    api = q.groupBy(F.col("unit_token").alias("user_token"),
                    F.trunc("payment_trx_recognized_date", "month").alias("month")).agg(
        F.sum("amount_base_unit_usd").alias("api"))
    daily = seller_daily.where(in_period("payment_trx_recognized_date", span)).groupBy(
        "user_token", F.trunc("payment_trx_recognized_date", "month").alias("month")).agg(
        F.sum("gpv_payment_amount_base_unit_usd").alias("total"), F.count(F.lit(1)).alias("rows"))
    # Months are gathered per seller, so that the join keeps API sellers only and payments are read once.
    api = api.groupBy("user_token").agg(F.collect_list(F.struct(
        "month", "api", F.lit(None).cast("long").alias("total"), F.lit(0).cast("long").alias("rows"))).alias("__api"))
    daily = daily.groupBy("user_token").agg(F.collect_list(F.struct(
        "month", F.lit(None).cast("long").alias("api"), "total", "rows")).alias("__daily"))
    both = F.concat("__api", F.coalesce("__daily", F.slice("__api", 1, 0)))
    j = api.join(daily, "user_token", "left").select("user_token", F.inline(both)).groupBy("user_token", "month").agg(
        *[F.sum(c).alias(c) for c in ("api", "total", "rows")])
    out = j.select("user_token", "month",
                   F.when(F.col("rows") > 0, to_dollars("total")).alias("total_gpv_dllr"),
                   to_dollars("api").alias("api_gpv_dllr"))
    return out.withColumn("api_share", safe_ratio("api_gpv_dllr", "total_gpv_dllr"))


# ------------------------------------------------------ quarter cohorts

def build_quarterly_trend_all_quarters(payments: DataFrame, seller_daily: DataFrame,
                                       chargebacks: DataFrame) -> DataFrame:
    """The quarter trend for every calendar quarter of the qualifying window."""
    quarters = C.quarters((2019, 1), (2021, 2))
    labels = [p.label for p in quarters]
    qc = cohort(qualifying_payments(payments), quarters)
    gpv = period_sums(seller_daily, "user_token", [
        Measure("gpv_payment_amount_base_unit_usd", "_GPV", quarters, "payment_trx_recognized_date")])
    cb = period_sums(chargebacks, "user_token", [
        Measure("chargeback_cents", "_cb", quarters, "payment_created_at", timestamp=True),
        Measure("loss_cents", "_loss", quarters, "payment_created_at", timestamp=True)])
    return Q.trend_rows(qc, gpv, cb, labels, C.QUARTER.periods_per_year)


def _next_quarter_start(batch_col, batches) -> F.Column:
    expr = None
    for p in batches:
        nxt = midnight(p.end + dt.timedelta(days=1))
        cond = batch_col == F.lit(p.label)
        expr = F.when(cond, nxt) if expr is None else expr.when(cond, nxt)
    return expr


def build_rating_asof_period_end(qtr_trend: DataFrame, risk_reviews: DataFrame) -> DataFrame:
    """Trend rows with the rating known at quarter end: the seller's reviews
    updated before the next quarter starts, latest time winning, ties each
    giving a row."""
    trend = qtr_trend.select("batch", "unit_token", "gpv_dllr", "annualized_gpv_band")
    # The quarters are a fixed short list, so each review is paired with the
    # quarters it precedes by an explode inside its task. Reviews are never
    # shuffled by seller alone, where a seller with a huge history would
    # land in one task; the grouped max below hashes on (batch, seller).
    bounds = F.array(*[F.struct(F.lit(p.label).alias("batch"),
                                _next_quarter_start(F.lit(p.label), C.QUARTER.batches).alias("bound"))
                       for p in C.QUARTER.batches])
    rv = risk_reviews.where(F.col("updated_at").isNotNull()).select(
        F.col("user_token").alias("unit_token"), "updated_at", "credit_risk_rating",
        F.explode(bounds).alias("__q"))
    cand = rv.where(F.col("updated_at") < F.col("__q.bound")).select(
        F.col("__q.batch").alias("batch"), "unit_token", "updated_at", "credit_risk_rating")
    latest = latest_per_key(cand, ["batch", "unit_token"], "updated_at").select(
        "batch", "unit_token", rating_ordinal("credit_risk_rating").alias("sqrr"))
    return trend.join(latest, ["batch", "unit_token"], "left").select(
        "batch", "unit_token", "sqrr", "gpv_dllr", "annualized_gpv_band")


def build_exposure_asof_period_end(qtr_trend: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Trend rows with the latest snapshot on or before quarter end, its
    greatest exposure and its age in days. Snapshots are first reduced to one
    row per seller and date."""
    ends = {p.label: p.end for p in C.QUARTER.batches}
    end = None
    for b, d in ends.items():
        cond = F.col("batch") == F.lit(b)
        end = F.when(cond, F.lit(d)) if end is None else end.when(cond, F.lit(d))
    trend = qtr_trend.select("batch", "unit_token", end.alias("period_end"))
    per_day = snapshots.where(F.col("cohort_date") <= F.lit(max(ends.values()))).groupBy(
        F.col("user_token").alias("unit_token"), "cohort_date").agg(
        F.max("non_delivery_exposure").alias("presale_dllr"))
    # Each seller-day is paired with the quarters whose end it does not pass
    # by an explode over the fixed quarter list, so the best snapshot is a
    # grouped max on (batch, seller) with no join on the seller alone.
    quarter_ends = F.array(*[F.struct(F.lit(b).alias("batch"), F.lit(d).alias("end")) for b, d in ends.items()])
    cand = per_day.select("unit_token", "cohort_date", "presale_dllr", F.explode(quarter_ends).alias("__q")).where(
        F.col("cohort_date") <= F.col("__q.end")).select(
        F.col("__q.batch").alias("batch"), "unit_token", "cohort_date", "presale_dllr")
    best = cand.groupBy("batch", "unit_token").agg(
        F.max(F.struct("cohort_date", "presale_dllr")).alias("s"))
    out = trend.join(best, ["batch", "unit_token"], "left")
    return out.select(
        "batch", "unit_token", F.col("s.cohort_date").alias("snapshot_date"),
        F.col("s.presale_dllr").alias("presale_dllr"),
        F.datediff("period_end", F.col("s.cohort_date")).alias("stale_days"))


# ---------------------------------------------------------- rule results

def _rule_rows(rule_results: DataFrame) -> DataFrame:
    return rule_results.where(F.col("created_at_millis").isNotNull()).withColumn(
        "__day", millis_to_date("created_at_millis")).withColumn(
        "__flag", (F.col("rule_outcome") == F.lit("FLAG")).cast("int"))


def build_rule_hits_by_rule(rule_results: DataFrame) -> DataFrame:
    """Results, flags, distinct sellers and distinct flagged sellers per rule
    and UTC quarter. Rows are first summed per (rule, quarter, seller), which
    makes both distinct counts plain counts."""
    r = _rule_rows(rule_results)
    per = r.groupBy("rule_name", quarter_label("__day").alias("quarter"), "user_token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__flag").alias("f"))
    return per.groupBy("rule_name", "quarter").agg(
        F.sum("n").alias("result_cnt"),
        F.sum("f").cast("long").alias("flag_cnt"),
        F.count("user_token").alias("seller_cnt"),
        F.count(F.when(F.col("f") > 0, F.col("user_token"))).alias("flagged_seller_cnt"))


def build_weekly_rule_sellers(rule_results: DataFrame) -> DataFrame:
    """Results, distinct sellers and flags per Monday-starting UTC week."""
    r = _rule_rows(rule_results)
    per = r.groupBy(week_start("__day").alias("week_start"), "user_token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__flag").alias("f"))
    return per.groupBy("week_start").agg(
        F.sum("n").alias("result_cnt"), F.count("user_token").alias("seller_cnt"),
        F.sum("f").cast("long").alias("flag_cnt"))


def build_rule_flag_loss_followup(rule_results: DataFrame, chargebacks: DataFrame, days: int = 90) -> DataFrame:
    """Per rule, flags followed within ``days`` x 24 hours by a chargeback
    that ended in a loss for the same seller.

    Losses are reduced to (seller, day, first and last loss time); each loss
    day is then spread over the ``days + 1`` flag days it can follow, and
    summarized per (seller, flag day). Every flag joins at most one row on
    the composite key, so a seller with many flags and losses never produces
    a pair per flag and loss.
    """
    flags = _rule_rows(rule_results).where(
        (F.col("__flag") == 1) & F.col("user_token").isNotNull()).select(
        "rule_result_id", "rule_name", "user_token", "__day",
        millis_to_timestamp("created_at_millis").alias("t"))
    loss_days = chargebacks.where(F.col("loss_cents") > 0).groupBy("user_token", F.to_date("chargeback_created_at").alias("loss_day")).agg(
        F.min("chargeback_created_at").alias("first_t"), F.max("chargeback_created_at").alias("last_t"))
    spread = loss_days.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(days)))).withColumn(
        "__day", F.date_sub("loss_day", F.col("k")))
    reach = spread.groupBy("user_token", "__day").agg(
        F.max(F.when(F.col("k") == 0, F.col("last_t"))).alias("same_day_last"),
        F.max(((F.col("k") > 0) & (F.col("k") < days)).cast("int")).alias("between"),
        F.min(F.when(F.col("k") == days, F.col("first_t"))).alias("end_day_first"))
    j = flags.join(reach, ["user_token", "__day"], "left")
    horizon = F.col("t") + F.expr(f"INTERVAL {days} DAYS")
    followed = (F.coalesce(F.col("same_day_last") > F.col("t"), F.lit(False))
                | F.coalesce(F.col("between") == 1, F.lit(False))
                | F.coalesce(F.col("end_day_first") <= horizon, F.lit(False)))
    g = j.groupBy("rule_name").agg(F.count(F.lit(1)).alias("flag_cnt"),
                                   F.count(F.when(followed, 1)).alias("followed_cnt"))
    return g.withColumn("followed_share", F.col("followed_cnt") / F.col("flag_cnt"))


# ------------------------------------------------------------- runners

def qualifying_payments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_qualifying_payments(_read(spark, data_dir, "payments"))


def api_product_mix(spark, data_dir):
    return build_api_product_mix(_read(spark, data_dir, "payments"))


def first_api_month_counts(spark, data_dir):
    return build_first_api_month_counts(_read(spark, data_dir, "payments"))


def payment_heavy_hitters(spark, data_dir):
    return build_payment_heavy_hitters(_read(spark, data_dir, "payments"))


def recognition_lag_profile(spark, data_dir):
    return build_recognition_lag_profile(_read(spark, data_dir, "payments"))


def loss_by_reason(spark, data_dir):
    return build_loss_by_reason(_read(spark, data_dir, "chargebacks"))


def chargeback_maturity(spark, data_dir):
    return build_chargeback_maturity(_read(spark, data_dir, "chargebacks"))


def top_chargeback_sellers(spark, data_dir):
    return build_top_chargeback_sellers(_read(spark, data_dir, "chargebacks"))


def chargeback_rate_by_product(spark, data_dir):
    return build_chargeback_rate_by_product(_read(spark, data_dir, "payments"), _read(spark, data_dir, "chargebacks"))


def cohort_retention(spark, data_dir):
    return build_cohort_retention(H.hy_cohort(spark, data_dir))


def band_migration(spark, data_dir):
    return build_band_migration(H.hy_trend(spark, data_dir))


def api_share_histogram(spark, data_dir):
    return build_api_share_histogram(H.hy_trend(spark, data_dir))


def halfyear_rate_report(spark, data_dir):
    return build_halfyear_rate_report(H.hy_trend(spark, data_dir))


def gpv_quantiles_by_batch(spark, data_dir):
    return build_gpv_quantiles_by_batch(H.hy_trend(spark, data_dir))


def seller_stratified_sample(spark, data_dir):
    return build_seller_stratified_sample(H.hy_trend(spark, data_dir))


def seller_monthly_volume(spark, data_dir):
    return build_seller_monthly_volume(_read(spark, data_dir, "payments"), _read(spark, data_dir, "seller_daily"))


def quarterly_trend_all_quarters(spark, data_dir):
    return build_quarterly_trend_all_quarters(_read(spark, data_dir, "payments"), _read(spark, data_dir, "seller_daily"),
                                              _read(spark, data_dir, "chargebacks"))


def rating_asof_period_end(spark, data_dir):
    return build_rating_asof_period_end(Q.qtr_trend(spark, data_dir), _read(spark, data_dir, "risk_reviews"))


def exposure_asof_period_end(spark, data_dir):
    return build_exposure_asof_period_end(Q.qtr_trend(spark, data_dir), _read(spark, data_dir, "exposure_snapshots"))


def rule_hits_by_rule(spark, data_dir):
    return build_rule_hits_by_rule(_read(spark, data_dir, "rule_results"))


def weekly_rule_sellers(spark, data_dir):
    return build_weekly_rule_sellers(_read(spark, data_dir, "rule_results"))


def rule_flag_loss_followup(spark, data_dir):
    return build_rule_flag_loss_followup(_read(spark, data_dir, "rule_results"), _read(spark, data_dir, "chargebacks"))
