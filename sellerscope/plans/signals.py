"""Per-seller signals scored against the seller's own past.

Two jobs live here:

* weekly chargeback and rule-flag anomaly scores, each seller-week compared
  with the mean and spread of that seller's earlier weeks;
* a next-quarter volume forecast for every API seller, a mean of its quarters
  in which older ones fade, with the size band it implies.

Both first aggregate the raw rows to one row per (seller, week) or (seller,
quarter). Spark's partial aggregation collapses a hot seller's rows on the
map side, so no shuffle carries more than one row per seller and period, and
every per-seller window afterwards holds at most one row per calendar period.
The history statistics are running or closed-form sums, so they stay in
built-in expressions with no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions.expressions import annualized_band, millis_to_date, week_start
from sellerscope.operators.core import qualifying_payments
from sellerscope.sources.tables import read_input

# Weeks of earlier history a seller needs before its weeks are scored.
MIN_HISTORY_WEEKS = 4
# Score at or above which a seller-week is reported as unusual.
ANOMALY_SCORE = 3.0
# Smallest spread used for a weekly count, so a seller with a flat history of
# zeros is not given an infinite score for its first single event.
MIN_COUNT_SPREAD = 1.0
# Weight of a quarter in the volume forecast, as a share of that of the quarter after it.
FADING = 0.3


def _week_counts(chargebacks: DataFrame, rule_results: DataFrame, seller_daily: DataFrame) -> DataFrame:
    """One row per (seller, Monday week) with any chargeback, rule flag or
    daily volume row; missing measures are zero."""
    cb = (chargebacks.dropDuplicates(["chargeback_id"])
          .groupBy("user_token", week_start(F.to_date("chargeback_created_at")).alias("week_start"))
          .agg(F.count(F.lit(1)).alias("chargeback_cnt"),
               F.sum("chargeback_cents").alias("chargeback_cents"),
               F.sum("loss_cents").alias("loss_cents")))
    flags = (rule_results
             .where((F.col("rule_outcome") == F.lit("FLAG"))
                    & F.col("user_token").isNotNull() & F.col("created_at_millis").isNotNull())
             .groupBy("user_token", week_start(millis_to_date("created_at_millis")).alias("week_start"))
             .agg(F.count(F.lit(1)).alias("flag_cnt")))
    gpv = (seller_daily
           .groupBy("user_token", week_start("payment_trx_recognized_date").alias("week_start"))
           .agg(F.sum("gpv_payment_amount_base_unit_usd").alias("gpv_cents")))
    keys = ["user_token", "week_start"]
    weeks = cb.join(flags, keys, "full_outer").join(gpv, keys, "full_outer")
    return weeks.select(
        *keys,
        F.coalesce("gpv_cents", F.lit(0)).alias("gpv_cents"),
        F.coalesce("chargeback_cnt", F.lit(0)).alias("chargeback_cnt"),
        F.coalesce("chargeback_cents", F.lit(0)).alias("chargeback_cents"),
        F.coalesce("loss_cents", F.lit(0)).alias("loss_cents"),
        F.coalesce("flag_cnt", F.lit(0)).alias("flag_cnt"),
    )


def _history_score(value: str, before, n: Column) -> tuple[Column, Column]:
    """Mean of the earlier weeks and the deviation of this week from it in
    units of the earlier weeks' spread. Weeks without a row count as zero:
    the running sums skip them and ``n`` counts them."""
    x = F.col(value).cast("double")
    s = F.sum(x).over(before)
    ss = F.sum(x * x).over(before)
    mean = F.coalesce(s, F.lit(0.0)) / n
    var = F.coalesce(ss, F.lit(0.0)) / n - mean * mean
    spread = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(MIN_COUNT_SPREAD))
    return mean, (x - mean) / spread


def build_chargeback_anomaly_scores(chargebacks: DataFrame, rule_results: DataFrame,
                                    seller_daily: DataFrame,
                                    min_history_weeks: int = MIN_HISTORY_WEEKS,
                                    threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Every seller-week with activity, scored for unusual chargeback and
    rule-flag counts against all of the seller's earlier weeks.

    A seller's history starts at its first week with any chargeback, flag or
    volume row; every calendar week from there up to the week before counts,
    quiet weeks as zero. The score of a measure is its deviation from the
    history mean in units of the history's standard deviation (at least
    ``MIN_COUNT_SPREAD``); ``anomaly_score`` is the larger of the two, and
    weeks with fewer than ``min_history_weeks`` earlier weeks get no score.
    """
    weeks = _week_counts(chargebacks, rule_results, seller_daily).where(F.col("user_token").isNotNull())
    by_seller = Window.partitionBy("user_token")
    before = by_seller.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    first_week = F.min("week_start").over(by_seller)
    n = (F.datediff("week_start", first_week) / F.lit(7)).cast("int")
    scored = weeks.withColumn("history_weeks", n)
    nd = F.when(F.col("history_weeks") > 0, F.col("history_weeks").cast("double"))
    cb_mean, cb_score = _history_score("chargeback_cnt", before, nd)
    fl_mean, fl_score = _history_score("flag_cnt", before, nd)
    enough = F.col("history_weeks") >= F.lit(min_history_weeks)
    scored = scored.select(
        "user_token", "week_start", "history_weeks",
        (F.col("gpv_cents") / F.lit(100.0)).alias("gpv_dllr"),
        "chargeback_cnt",
        (F.col("chargeback_cents") / F.lit(100.0)).alias("chargeback_dllr"),
        (F.col("loss_cents") / F.lit(100.0)).alias("loss_dllr"),
        "flag_cnt",
        F.when(enough, cb_mean).alias("chargeback_cnt_mean"),
        F.when(enough, fl_mean).alias("flag_cnt_mean"),
        F.when(enough, cb_score).alias("chargeback_score"),
        F.when(enough, fl_score).alias("flag_score"),
    )
    best = F.greatest("chargeback_score", "flag_score")
    return scored.withColumn("anomaly_score", best).withColumn(
        "is_anomaly", F.coalesce(best >= F.lit(threshold), F.lit(False)))


def _quarter_index(date) -> Column:
    """Quarters since year 0: year * 4 + quarter - 1."""
    return F.year(date) * F.lit(4) + F.quarter(date) - F.lit(1)


def _quarter_text(index: Column) -> Column:
    return F.concat(F.floor(index / F.lit(4)).cast("string"), F.lit("Q"), (index % F.lit(4) + F.lit(1)).cast("string"))


def _band_rank(band: str) -> Column:
    """Position of a band label; every label starts with its digit."""
    return F.substring(F.col(band), 1, 1).cast("int")


def last_complete_quarter(seller_daily: DataFrame) -> int | None:
    """Index of the latest quarter the daily table covers to its last day.

    One scalar aggregate over the table; the data's last day ends its quarter
    only if the next day falls in another quarter."""
    row = seller_daily.agg(F.max("payment_trx_recognized_date").alias("d")).select(
        _quarter_index(F.col("d")).alias("q"),
        _quarter_index(F.date_add(F.col("d"), 1)).alias("q_next")).first()
    if row is None or row["q"] is None:
        return None
    return row["q"] if row["q_next"] != row["q"] else row["q"] - 1


def build_gpv_forecast_next_quarter(payments: DataFrame, seller_daily: DataFrame,
                                    last_quarter: int | None = None, fading: float = FADING) -> DataFrame:
    """Next-quarter volume forecast for every API seller, from its quarterly totals.

    API sellers are those with a qualifying API payment. The forecast is the
    mean of all quarters from the seller's first one with daily rows to
    ``last_quarter``, the last one the data covers completely; each quarter
    weighs ``fading`` times the one after it, and quiet quarters count as zero.
    Sellers without such history have NULL measures. Bands use the annualized
    quarterly volume.
    """
    if last_quarter is None:
        last_quarter = last_complete_quarter(seller_daily)
    sellers = qualifying_payments(payments).where(F.col("unit_token").isNotNull()).select(
        F.col("unit_token").alias("user_token")).distinct()
    L = F.lit(-1 if last_quarter is None else last_quarter)
    qi = _quarter_index("payment_trx_recognized_date")
    per_q = seller_daily.groupBy("user_token", qi.alias("qi")).agg(
        (F.coalesce(F.sum("gpv_payment_amount_base_unit_usd"), F.lit(0)) / 100).alias("y")).where(F.col("qi") <= L)
    sums = per_q.groupBy("user_token").agg(
        (L - F.min("qi") + 1).alias("n"), F.sum(F.when(F.col("qi") == L, F.col("y")).otherwise(0.0)).alias("last"),
        F.sum(F.col("y") * F.pow(F.lit(fading), L - F.col("qi"))).alias("weighted"))
    weights = (1 - F.pow(F.lit(fading), "n")) / (1 - fading)
    out = sellers.join(sums, "user_token", "left").select(
        "user_token", _quarter_text(L).alias("last_quarter"), _quarter_text(L + 1).alias("forecast_quarter"),
        F.coalesce("n", F.lit(0)).cast("int").alias("history_quarters"),
        F.round("last", 2).alias("last_quarter_gpv_dllr"),
        F.round(F.col("weighted") / weights, 2).alias("forecast_gpv_dllr"))
    return out.withColumns({
        "current_band": annualized_band("last_quarter_gpv_dllr", 4),
        "forecast_band": annualized_band("forecast_gpv_dllr", 4)}).withColumn(
        "band_move", F.signum(_band_rank("forecast_band") - _band_rank("current_band")).cast("int"))


# ------------------------------------------------------------- runners

def chargeback_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_chargeback_anomaly_scores(read_input(spark, data_dir, "chargebacks"),
                                           read_input(spark, data_dir, "rule_results"),
                                           read_input(spark, data_dir, "seller_daily"))


def gpv_forecast_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gpv_forecast_next_quarter(read_input(spark, data_dir, "payments"),
                                           read_input(spark, data_dir, "seller_daily"))
