"""Reports as they stood at earlier times, from what was known by then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.config import HALF_YEAR, Period
from sellerscope.functions.expressions import in_period_ts, midnight, period_label, safe_ratio, to_dollars
from sellerscope.operators.core import qualifies
from sellerscope.sources.tables import read_input

#: Each 1 January and 1 July on which earlier half-years are looked at again.
REPORT_DATES = tuple(dt.date(y, m, 1) for y in range(2019, 2023) for m in (1, 7))[1:]


def _newest_first(key: str, *order: str):
    return Window.partitionBy(key).orderBy(*[F.desc_nulls_last(c) for c in order])


def _replaced_at(known: str, newest_first) -> Column:
    """When a version of a key stopped to hold: the first time that a newer one was known; NULL for the newest.

    Of rows that repeat exactly, only one holds for any time.
    """
    return F.min(known).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))


# ------------------------------------------------------- cost of open disputes

def build_dispute_loss_reserve(chargebacks: DataFrame, dispute_updates: DataFrame) -> DataFrame:
    """What open disputes of each reason would cost at each month's end, beside what they did cost.

    The reserve is the disputed amount times the share that decided disputes of the reason had
    lost by then. Each state of a dispute is added to the month in which it begins and taken
    off again in the month in which the next one begins. Running totals over months then give
    every month's end, and no dispute is repeated for the months that it stays as it is.
    """
    disputes = chargebacks.select("chargeback_id", "reason_code", "chargeback_cents").distinct()
    newest_first = _newest_first("chargeback_id", "updated_at", "dispute_update_id")
    states = dispute_updates.select(
        "chargeback_id", F.trunc("updated_at", "month").alias("begins"), F.trunc(_replaced_at("updated_at", newest_first), "month").alias("ends"),
        F.col("known_loss_cents").alias("loss"), F.first("known_loss_cents").over(newest_first).alias("final"))
    states = states.where("ends is null or begins < ends").join(disputes, "chargeback_id")
    steps = F.explode(F.array(F.struct(F.col("begins").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("ends").alias("month"), F.lit(-1).alias("sign"))))
    steps = states.select("*", steps.alias("step")).select("*", "step.*").where("month is not null")

    is_open = F.col("loss").isNull()
    measures = {
        "open_cnt": F.when(is_open, F.lit(1)), "open_cents": F.when(is_open, F.col("chargeback_cents")),
        "final_cents": F.when(is_open, F.col("final")), "undecided_cnt": F.when(is_open & F.col("final").isNull(), F.lit(1)),
        "decided_cents": F.when(~is_open, F.col("chargeback_cents")), "lost_cents": F.col("loss")}
    changes = steps.groupBy("reason_code", "month").agg(*[F.sum(F.coalesce(m, F.lit(0)) * F.col("sign")).alias(n) for n, m in measures.items()])

    # From here on there is one row for each reason and month.
    by_month = Window.partitionBy("reason_code").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    totals = changes.select("reason_code", "month", until.alias("until"), *[F.sum(n).over(by_month).alias(n) for n in measures])
    months = F.explode(F.expr("sequence(month, until, interval 1 month)"))
    share = safe_ratio("lost_cents", "decided_cents")
    return totals.where("open_cnt > 0").withColumn("month", months).select(
        "month", "reason_code", "open_cnt", to_dollars("open_cents").alias("open_dllr"), share.alias("loss_share"),
        (to_dollars("open_cents").cast("double") * share).alias("reserve_dllr"), to_dollars("final_cents").alias("final_loss_dllr"), "undecided_cnt")


# --------------------------------------------------------- restated half-years

def _at_dates(rows: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Sums of ``rows`` by ``keys`` and report date; a row counts on the dates numbered ``since`` until before ``until``.

    Rows are summed before they are repeated for the dates, of which most share the same ones.
    """
    spans = rows.where("since < until").groupBy(*keys, "since", "until").agg(*[F.sum(c).alias(c) for c in sums])
    each = spans.withColumn("report", F.explode(F.sequence("since", F.col("until") - 1)))
    return each.groupBy(*keys, "report").agg(*[F.sum(c).alias(c) for c in sums])


def build_report_vintages(payments: DataFrame, payment_changes: DataFrame, chargebacks: DataFrame, dispute_updates: DataFrame,
                          batches: Sequence[Period] = HALF_YEAR.batches, dates: Sequence[dt.date] = REPORT_DATES) -> DataFrame:
    """Sellers, API volume, chargebacks and losses of each half-year as known at each later report date.

    A payment holds as its newest change known before the date has it, or as it was loaded.
    A dispute counts from its opening with the loss known by then, if its seller has a payment
    in the half-year as known by then.
    """
    def passed(time: str) -> Column:
        """How many report dates had come by ``time``; what was known then counts from the next one on."""
        return reduce(add, [(F.col(time) >= midnight(d)).cast("int") for d in dates])

    ever = F.lit(len(dates))
    batch, cents = period_label("payment_trx_recognized_date", batches), F.col("amount_base_unit_usd").alias("api_cents")
    loaded = payments.where(qualifies()).select(
        "payment_id", F.lit(None).cast("long").alias("change_id"), F.col("payment_created_at").alias("known"), "unit_token", batch.alias("batch"), cents)
    stays = ~F.col("change_type").eqNullSafe("REMOVED") & qualifies()
    changed = payment_changes.select("payment_id", "change_id", F.col("changed_at").alias("known"), "unit_token", F.when(stays, batch).alias("batch"), cents)
    versions = loaded.unionByName(changed).withColumn("replaced", _replaced_at("known", _newest_first("payment_id", "change_id")))
    versions = versions.where("unit_token is not null and batch is not null").select(
        "unit_token", "batch", "api_cents", passed("known").alias("since"), F.coalesce(passed("replaced"), ever).alias("until"))
    sellers = _at_dates(versions, ["unit_token", "batch"], ["api_cents"])

    taken_in = F.coalesce(*[F.when(in_period_ts("payment_created_at", p), F.lit(p.label)) for p in batches])
    disputes = chargebacks.select("chargeback_id", F.col("user_token").alias("unit_token"), taken_in.alias("batch"),
                                  passed("chargeback_created_at").alias("opened"), "chargeback_cents").where("batch is not null").distinct()
    losses = dispute_updates.withColumn("replaced", _replaced_at("updated_at", _newest_first("chargeback_id", "updated_at", "dispute_update_id")))
    losses = losses.select("chargeback_id", "known_loss_cents", passed("updated_at").alias("known"), F.coalesce(passed("replaced"), ever).alias("until"))
    losses = losses.where("known_loss_cents <> 0 and known < until").join(disputes, "chargeback_id").select(
        "unit_token", "batch", F.greatest("known", "opened").alias("since"), "until", F.lit(0).cast("long").alias("cb_cents"), F.col("known_loss_cents").alias("loss_cents"))
    opened = disputes.select("unit_token", "batch", F.col("opened").alias("since"), ever.alias("until"),
                             F.col("chargeback_cents").alias("cb_cents"), F.lit(0).cast("long").alias("loss_cents"))
    disputed = _at_dates(opened.unionByName(losses), ["unit_token", "batch"], ["cb_cents", "loss_cents"])

    amounts = ("api_cents", "cb_cents", "loss_cents")
    found = sellers.join(disputed, ["unit_token", "batch", "report"], "left").groupBy("batch", "report").agg(
        F.count(F.lit(1)).alias("seller_cnt"), *[F.sum(c).alias(c) for c in amounts])
    rows = [(p.label, n, d) for p in batches for n, d in enumerate(dates) if d > p.end]
    reports = payments.sparkSession.createDataFrame(rows, "batch string, report int, report_date date")
    known = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return reports.join(found, ["batch", "report"], "left").select(
        "batch", "report_date", known("seller_cnt").alias("seller_cnt"), *[to_dollars(known(c)).alias(c.replace("_cents", "_dllr")) for c in amounts])


def dispute_loss_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dispute_loss_reserve(*[read_input(spark, data_dir, n) for n in ("chargebacks", "dispute_updates")])


def report_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_report_vintages(*[read_input(spark, data_dir, n) for n in ("payments", "payment_changes", "chargebacks", "dispute_updates")])
