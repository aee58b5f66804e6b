"""Which risk rules catch losses that no other rule catches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions.expressions import millis_to_timestamp, safe_ratio, to_dollars
from sellerscope.session import stored
from sellerscope.sources.tables import read_input


def losses_by_rules(rule_results: DataFrame, flagged_payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Losses summed by the set of rules that had flagged the payment before it was disputed; the set is empty where none had."""
    lost = chargebacks.where("loss_cents > 0").select("chargeback_id", "payment_id", "chargeback_created_at", "loss_cents").distinct()
    flags = rule_results.where("rule_outcome = 'FLAG' and created_at_millis is not null")
    first = flags.join(flagged_payments.where("payment_id is not null"), "rule_result_id").groupBy("payment_id", "rule_name").agg(
        F.min("created_at_millis").alias("flagged"))
    in_time = F.when(millis_to_timestamp("flagged") < F.col("chargeback_created_at"), F.col("rule_name"))
    caught = lost.join(first, "payment_id", "left").groupBy("chargeback_id", "loss_cents").agg(F.sort_array(F.collect_set(in_time)).alias("rules"))
    return caught.groupBy("rules").agg(F.sum("loss_cents").alias("cents"))


def keep_order(losses: DataFrame) -> list[tuple[str, int]]:
    """Rules with the loss that each adds, the one that adds most first; ties go to the name first by code points.

    One pass over the summed losses finds the next rule, so the driver sees one row for
    each rule. Rules that add nothing are left out.
    """
    order: list[tuple[str, int]] = []
    while True:
        kept = F.array(*[F.lit(rule) for rule, _ in order]).cast("array<string>")
        left = losses.where(~F.arrays_overlap("rules", kept)).select(F.explode("rules").alias("rule_name"), "cents")
        best = left.groupBy("rule_name").agg(F.sum("cents").alias("cents")).orderBy(F.desc("cents"), "rule_name").first()
        if best is None:
            return order
        order.append((best["rule_name"], best["cents"]))


def build_rule_keep_order(rule_results: DataFrame, flagged_payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Rules ranked by the losses that each catches beyond the rules ranked before it.

    The last rules add little or nothing and are the first to retire.
    """
    losses = stored(losses_by_rules(rule_results, flagged_payments, chargebacks), "losses-by-rules")
    order = [(rule, place, cents) for place, (rule, cents) in enumerate(keep_order(losses))]
    ranked = losses.sparkSession.createDataFrame(order, "rule_name string, place int, added long")
    total = losses.agg(F.sum("cents")).first()[0]
    flags = rule_results.where("rule_outcome = 'FLAG'").groupBy("rule_name").agg(F.count(F.lit(1)).alias("flag_cnt"))
    caught = losses.select(F.explode("rules").alias("rule_name"), "cents").groupBy("rule_name").agg(F.sum("cents").alias("caught"))
    rules = flags.join(caught, "rule_name", "left").join(ranked, "rule_name", "left")
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("place"), "rule_name")  # one row for each rule
    nothing = F.lit(0).cast("long")
    added = F.coalesce("added", nothing)
    return rules.select(
        "rule_name", F.row_number().over(in_order).alias("keep_rank"), "flag_cnt", to_dollars(F.coalesce("caught", nothing)).alias("caught_dllr"),
        to_dollars(added).alias("added_dllr"), safe_ratio(F.sum(added).over(in_order), F.lit(total).cast("long")).alias("kept_share"))


def rule_keep_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rule_keep_order(*[read_input(spark, data_dir, n) for n in ("rule_results", "flagged_payments", "chargebacks")])
