"""Reports for people who act on risk: where disputes are heading, which sellers
to review or warn, why rates changed and how long sellers go without a loss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions.expressions import MONEY, half_year_label, midnight, rating_ordinal, to_dollars
from sellerscope.operators.core import qualifying_payments
from sellerscope.plans import quarter as Q
from sellerscope.sources.tables import read_input

#: Payments of which one task remembers the ids to find copies.
PAYMENTS_PER_TASK = 1_000_000


def _month_number(day) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def build_chargeback_projection(chargebacks: DataFrame, seller_daily: DataFrame,
                                as_of: dt.date = dt.date(2021, 6, 1)) -> DataFrame:
    """Chargeback dollars per payment month: known by the month of ``as_of``,
    expected in the end, and actual.

    Disputes of earlier months show by how much dollars grow from one age in
    months to the next; a young month's dollars are multiplied by the growth
    that is still ahead of it. The table of months and ages is small.
    """
    now = as_of.year * 12 + as_of.month - 1
    d = chargebacks.select("chargeback_id", "payment_created_at", "chargeback_created_at", "chargeback_cents").distinct()
    d = d.select(_month_number("payment_created_at").alias("m"), _month_number("chargeback_created_at").alias("opened"),
                 "chargeback_cents").where(F.col("m") <= now)
    ages = d.groupBy("m", "opened").agg(F.sum("chargeback_cents").alias("cents"))
    known = ages.where(F.col("opened") <= now).withColumn("age", F.greatest(F.col("opened") - F.col("m"), F.lit(0)))

    lowest, highest = F.greatest(F.col("age") - 1, F.lit(0)), now - 1 - F.col("m")
    steps = known.where(lowest <= highest).select("cents", "age", F.explode(F.sequence(lowest, highest)).alias("a"))
    growth = steps.groupBy("a").agg(
        F.sum("cents").alias("after"), F.sum(F.when(F.col("a") >= F.col("age"), F.col("cents")).otherwise(0)).alias("before"))
    growth = growth.select("a", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0).alias("f"))
    ahead = growth.select("f", F.explode(F.sequence(F.lit(0), "a")).alias("age_now")).groupBy("age_now").agg(
        F.product("f").alias("factor"))

    months = known.agg(F.min("m").alias("m")).select(F.explode(F.sequence("m", F.lit(now))).alias("m"))
    sums = ages.groupBy("m").agg(F.sum(F.when(F.col("opened") <= now, F.col("cents"))).alias("known"),
                                 F.sum("cents").alias("actual"))
    gpv = seller_daily.groupBy(_month_number("payment_trx_recognized_date").alias("m")).agg(
        F.sum("gpv_payment_amount_base_unit_usd").alias("gpv"))
    rows = months.join(sums, "m", "left").join(gpv, "m", "left").withColumn("age_now", now - F.col("m"))
    rows = rows.join(ahead, "age_now", "left").fillna({"known": 0, "actual": 0, "factor": 1.0})
    expected = F.col("known") / 100 * F.col("factor")
    return rows.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("payment_month"),
        to_dollars("known").alias("cb_dllr"), expected.alias("expected_cb_dllr"), to_dollars("actual").alias("actual_cb_dllr"),
        to_dollars("gpv").alias("gpv_dllr"),
        F.when(F.col("gpv") > 0, expected / (F.col("gpv") / 100) * 10000).alias("expected_cb_rate"))


def build_unreviewed_exposure(snapshots: DataFrame, risk_reviews: DataFrame, as_of: dt.date = dt.date(2021, 6, 30),
                              days: int = 365) -> DataFrame:
    """Sellers with exposure on the latest snapshot date up to ``as_of`` whose
    last review is more than ``days`` days old or missing, largest exposure first."""
    rows = snapshots.where(F.col("cohort_date") <= F.lit(as_of))
    latest = rows.agg(F.max("cohort_date").alias("cohort_date"))
    exposed = rows.join(F.broadcast(latest), "cohort_date").groupBy("user_token").agg(
        F.max("non_delivery_exposure").alias("presale_dllr")).where(F.col("presale_dllr") > 0)
    reviews = risk_reviews.where(F.col("updated_at") < midnight(as_of + dt.timedelta(days=1))).groupBy("user_token").agg(
        F.max(F.struct("updated_at", rating_ordinal("credit_risk_rating").alias("sqrr"))).alias("r"))
    found = exposed.join(reviews, "user_token", "left").select(
        "user_token", "presale_dllr", F.to_date("r.updated_at").alias("last_review_date"), "r.sqrr")
    old = F.col("last_review_date").isNull() | (F.datediff(F.lit(as_of), "last_review_date") > days)
    return found.where(old).orderBy(F.desc("presale_dllr"), "user_token")


def build_excessive_dispute_months(payments: DataFrame, chargebacks: DataFrame, min_disputes: int = 3,
                                   per_payments: int = 100) -> DataFrame:
    """Sellers' months with at least ``min_disputes`` disputes and one dispute
    per ``per_payments`` payments, and how many such months came in a row."""
    month = F.trunc(F.to_date("chargeback_created_at"), "month")
    cb = chargebacks.select("chargeback_id", "user_token", month.alias("month"), "chargeback_cents").distinct()
    cb = cb.groupBy("user_token", "month").agg(
        F.count(F.lit(1)).alias("cb_cnt"), F.sum("chargeback_cents").alias("cents")).where(F.col("cb_cnt") >= min_disputes)
    # Payments are freed of copies only where a seller has enough disputes. They are dealt out by id
    # first, to more tasks the more payments there are, so that no task has to remember many ids.
    tasks = max(int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions")), payments.count() // PAYMENTS_PER_TASK + 1)
    paid = payments.where(F.col("is_gpv") == 1).select(
        "payment_id", F.col("unit_token").alias("user_token"), F.trunc("payment_trx_recognized_date", "month").alias("month"))
    paid = paid.join(cb.select("user_token", "month"), ["user_token", "month"], "left_semi").repartition(
        tasks, "payment_id").distinct().groupBy(
        "user_token", "month").agg(F.count(F.lit(1)).alias("payment_cnt"))
    found = cb.join(paid, ["user_token", "month"], "left").fillna({"payment_cnt": 0}).where(
        F.col("cb_cnt") * per_payments >= F.col("payment_cnt"))
    by_month = Window.partitionBy("user_token").orderBy("month")
    run = _month_number("month") - F.row_number().over(by_month)
    in_run = Window.partitionBy("user_token", "__run").orderBy("month")
    return found.withColumn("__run", run).select(
        "user_token", "month", "cb_cnt", to_dollars("cents").alias("cb_dllr"), "payment_cnt",
        F.try_divide("cb_cnt", "payment_cnt").alias("cb_share"), F.row_number().over(in_run).alias("months_in_row"))


def build_rate_change_drivers(qtr_trend: DataFrame, before: str = "2019Q1", after: str = "2021Q1") -> DataFrame:
    """How much of the change in chargeback and loss rates comes from a shift
    between size bands and how much from changed rates within them."""
    amount = lambda column, quarter: F.coalesce(
        F.sum(F.when(F.col("batch") == quarter, F.col(column))), F.lit(0)).cast("double")
    bands = qtr_trend.where(F.col("annualized_gpv_band").isNotNull() & F.col("batch").isin(before, after)).groupBy(
        "annualized_gpv_band").agg(*[amount(c, q).alias(f"{c}{i}") for c in ("gpv_dllr", "cb_dllr", "loss_dllr")
                                     for i, q in enumerate((before, after))])
    rows = bands.select("annualized_gpv_band", F.col("gpv_dllr0").alias("g0"), F.col("gpv_dllr1").alias("g1"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_dllr0").alias("m0"), F.col(f"{m}_dllr1").alias("m1")) for m in ("cb", "loss")])))
    every = Window.partitionBy("measure")
    for i in "01":
        total = F.sum(f"g{i}").over(every)
        rows = rows.withColumn(f"v{i}", F.when(total > 0, total)).withColumns({
            f"share{i}": F.col(f"g{i}") / F.col(f"v{i}"), f"part{i}": F.col(f"m{i}") / F.col(f"v{i}") * 10000})
        rows = rows.withColumn(f"rate{i}", F.when(F.col(f"g{i}") > 0, F.col(f"part{i}") / F.col(f"share{i}")))
    overall = (F.sum("part0").over(every) + F.sum("part1").over(every)) / 2
    usual = F.coalesce((F.col("rate0") + F.col("rate1")) / 2, "rate0", "rate1", F.lit(0.0))
    shift = F.col("share1") - F.col("share0")
    names = {f"share_{before}": F.col("share0"), f"share_{after}": F.col("share1"), f"rate_{before}": F.col("rate0"),
             f"rate_{after}": F.col("rate1"), "mix_effect": shift * (usual - overall),
             "rate_effect": F.col("part1") - F.col("part0") - shift * usual}
    return rows.select("measure", "annualized_gpv_band", *[F.round(c, 6).alias(n) for n, c in names.items()])


def build_first_loss_survival(payments: DataFrame, chargebacks: DataFrame, period_days: int = 30) -> DataFrame:
    """Share of API sellers without a loss after each period since their start,
    by the half-year in which they started; sellers count only while they were watched."""
    sellers = qualifying_payments(payments).where("unit_token is not null").groupBy(
        F.col("unit_token").alias("user_token")).agg(F.min("payment_trx_recognized_date").alias("start"))
    opened = F.to_date("chargeback_created_at")
    end = chargebacks.select(F.max(opened)).scalar()
    losses = chargebacks.where(F.col("loss_cents") > 0).select("user_token", opened.alias("day")).distinct()
    first = sellers.join(losses, "user_token", "left").groupBy("user_token", "start").agg(
        F.min(F.when(F.col("day") >= F.col("start"), F.col("day"))).alias("loss")).withColumn("end", end).where("start <= end")
    span = F.floor(F.datediff(F.coalesce("loss", "end"), "start") / period_days).cast("int")
    spans = first.groupBy(half_year_label("start").alias("first_batch"), span.alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.count("loss").alias("loss_cnt"))
    every = spans.groupBy("first_batch").agg(F.max("period").alias("p")).select(
        "first_batch", F.explode(F.sequence(F.lit(0), "p")).alias("period"))
    rows = every.join(spans, ["first_batch", "period"], "left").fillna(0)
    order = Window.partitionBy("first_batch").orderBy("period")
    rows = rows.withColumn("at_risk_cnt", F.sum("n").over(order.rowsBetween(0, Window.unboundedFollowing)))
    kept = F.product(1 - F.col("loss_cnt") / F.col("at_risk_cnt")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("first_batch", "period", "at_risk_cnt", "loss_cnt", kept.alias("survival"))


# ------------------------------------------------------------- runners

def chargeback_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_chargeback_projection(read_input(spark, data_dir, "chargebacks"), read_input(spark, data_dir, "seller_daily"))


def unreviewed_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unreviewed_exposure(read_input(spark, data_dir, "exposure_snapshots"), read_input(spark, data_dir, "risk_reviews"))


def excessive_dispute_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_excessive_dispute_months(read_input(spark, data_dir, "payments"), read_input(spark, data_dir, "chargebacks"))


def rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rate_change_drivers(Q.qtr_trend(spark, data_dir))


def first_loss_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_first_loss_survival(read_input(spark, data_dir, "payments"), read_input(spark, data_dir, "chargebacks"))
