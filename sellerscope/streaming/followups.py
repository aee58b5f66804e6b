"""Rule flags that a loss follows, found while flags and disputes arrive."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.functions.expressions import millis_to_timestamp
from sellerscope.session import job_dir
from sellerscope.streaming.jobs import run_available, stream_input
from sellerscope.streaming.store import PartitionVersions, month_part

#: Days within which a loss follows a flag.
DAYS = 90
#: How far behind the newest rows of its input a row may come and still count.
LATENESS = "7 days"
#: Parts into which the flags of one seller and span of days are dealt, so that the busiest one is spread over tasks.
SPREAD = 4


def _instant(time: str) -> Column:
    """A wall-clock time in UTC as the instant that watermarks need, whatever the session's time zone."""
    parts = [F.extract(F.lit(p), F.col(time)) for p in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    return F.make_timestamp_ltz(*parts, F.lit("UTC"))


def followed_flags(rule_results: DataFrame, chargebacks: DataFrame, days: int = DAYS, lateness: str = LATENESS) -> DataFrame:
    """Flags of two streams that a dispute ending in a loss follows within ``days`` x 24 hours, each flag once.

    Watermarks bound what is kept: a flag is forgotten when its time has run out, and a loss
    when no flag before it can still come. The slower input sets the pace for both. Time is cut into
    spans of ``days``: a flag is compared only with the losses of its span and the next.
    """
    span = days * 86_400_000
    flags = rule_results.where("rule_outcome = 'FLAG' and user_token is not null and created_at_millis is not null").select(
        "rule_result_id", "rule_name", "user_token", "created_at_millis", F.timestamp_millis("created_at_millis").alias("flagged"),
        F.pmod("rule_result_id", F.lit(SPREAD)).cast("int").alias("part"), F.floor(F.col("created_at_millis") / span).alias("span"))
    disputed = _instant("chargeback_created_at")
    losses = chargebacks.where("loss_cents > 0 and user_token is not null").select(
        F.col("user_token").alias("loser"), disputed.alias("disputed"), F.unix_micros(disputed).alias("disputed_micros"),
        F.explode(F.sequence(F.lit(0), F.lit(2 * SPREAD - 1))).alias("copy"))
    losses = losses.select("loser", "disputed", "disputed_micros", F.pmod("copy", F.lit(SPREAD)).alias("loss_part"),
                           (F.floor(F.col("disputed_micros") / (span * 1000)) - F.floor(F.col("copy") / SPREAD)).alias("loss_span"))
    # The days of an interval can be an hour longer or shorter where clocks change, so
    # one day more bounds what is kept, and the numbers decide.
    in_time = F.expr(f"disputed > flagged and disputed <= flagged + interval '{days + 1}' day")
    in_time &= F.col("disputed_micros") <= (F.col("created_at_millis") + span) * 1000
    same = (F.col("user_token") == F.col("loser")) & (F.col("part") == F.col("loss_part")) & (F.col("span") == F.col("loss_span"))
    return flags.withWatermark("flagged", lateness).join(losses.withWatermark("disputed", lateness), same & in_time, "left_semi")


def flag_losses(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the flags and disputes that have arrived since the last run and return all flags followed by a loss so far."""
    table = PartitionVersions(os.path.join(out_dir, "followed"), "rule_result_id long, rule_name string, user_token string, flagged_at timestamp_ntz",
                              month_part("flagged_at"), append=True)
    results, disputes = [stream_input(spark, data_dir, n, max_files_per_trigger) for n in ("rule_results", "chargebacks")]
    run_available(followed_flags(results, disputes),
                  lambda batch, batch_id: table.write(batch.withColumn("flagged_at", millis_to_timestamp("created_at_millis")), batch_id), out_dir)
    return table.read(spark)


def flag_loss_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_losses(spark, data_dir, job_dir(spark, "flag_loss_stream", data_dir))


FLAG_LOSS_STREAM_SQL = """
SELECT rule_result_id, rule_name, user_token, make_timestamp(created_at_millis * 1000) AS flagged_at
FROM rule_results f
WHERE rule_outcome = 'FLAG' AND EXISTS (
    SELECT 1 FROM chargebacks c
    WHERE c.user_token = f.user_token AND loss_cents > 0 AND chargeback_created_at > make_timestamp(created_at_millis * 1000)
        AND chargeback_created_at <= make_timestamp(created_at_millis * 1000) + INTERVAL 90 DAY)
"""
