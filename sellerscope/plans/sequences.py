"""Sequences of rule flags that come before losses more often than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.functions.expressions import millis_to_date
from sellerscope.session import stored
from sellerscope.sources.tables import read_input

#: First and last calendar quarter whose flags count, as (year, quarter).
FIRST_QUARTER, LAST_QUARTER = (2019, 1), (2021, 1)
#: A sequence is reported if at least one in this many of the cases with a loss has it.
ONE_IN = 100
_CASE = ["user_token", "quarter"]


def _quarter(day):
    return F.year(day) * 4 + F.quarter(day)


def build_rules_before_loss(rule_results: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Sequences of one to three rules, how many cases have them and how much oftener than usual a loss follows.

    A case is a seller and quarter with a flag; a loss follows if the seller has one in
    the next quarter. Other flags may lie between those of a sequence.

    No list of all flags of a case is needed. Rule b comes after rule a if any b is later than
    the first a; the sequence a, b, c is there if the first such b is earlier than the last c. So a case
    shrinks to a few times for each rule and pair of rules, and only the days of a busy seller meet.
    """
    day, place = millis_to_date("created_at_millis"), F.struct("created_at_millis", "rule_result_id")
    first, last = (year * 4 + quarter for year, quarter in (FIRST_QUARTER, LAST_QUARTER))
    flags = rule_results.where((F.col("rule_outcome") == "FLAG") & F.col("user_token").isNotNull() & F.col("created_at_millis").isNotNull())
    flags = flags.select("user_token", _quarter(day).alias("quarter"), day.alias("day"), F.col("rule_name").alias("rule"), place.alias("place"))
    flags = flags.where(F.col("quarter").between(first, last))
    losses = chargebacks.where("loss_cents > 0").select("user_token", (_quarter("chargeback_created_at") - 1).alias("quarter")).distinct()

    rules = flags.groupBy(*_CASE, "rule").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    cases = rules.groupBy(*_CASE).agg(F.collect_list(F.struct("rule", "first", "last")).alias("rules"))
    cases = stored(cases.join(losses.withColumn("loss", F.lit(1)), _CASE, "left").fillna(0, ["loss"]), "flag-cases")

    days = flags.select(*_CASE, "day").distinct().join(cases.select(*_CASE, "rules"), _CASE)
    later = flags.join(days, [*_CASE, "day"]).select(*_CASE, "rule", "place", F.explode("rules").alias("before")).where("before.first < place")
    pairs = later.groupBy(*_CASE, F.col("before.rule").alias("rule_1"), F.col("rule").alias("rule_2")).agg(F.min("place").alias("place"))
    pairs = pairs.join(cases, _CASE)

    ends = F.transform(F.filter("rules", lambda r: r["last"] > F.col("place")), lambda r: r["rule"])
    nothing = F.lit(None).cast("string")
    found = cases.select(F.explode("rules.rule").alias("rule_1"), nothing.alias("rule_2"), nothing.alias("rule_3"), "loss").unionByName(
        pairs.select("rule_1", "rule_2", F.explode(F.concat(F.array(nothing), ends)).alias("rule_3"), "loss"))
    found = found.groupBy("rule_1", "rule_2", "rule_3").agg(F.count(F.lit(1)).alias("case_cnt"), F.sum("loss").alias("loss_case_cnt"))
    all_losses, usual = cases.agg(F.sum("loss")).scalar(), cases.agg(F.avg("loss")).scalar()
    return found.where((F.col("loss_case_cnt") > 0) & (F.col("loss_case_cnt") * ONE_IN >= all_losses)).withColumn(
        "lift", F.col("loss_case_cnt") / F.col("case_cnt") / usual)


def rules_before_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rules_before_loss(read_input(spark, data_dir, "rule_results"), read_input(spark, data_dir, "chargebacks"))


RULES_BEFORE_LOSS_SQL = """
WITH flags AS (
    SELECT user_token, rule_name, created_at_millis AS t, rule_result_id AS id,
        year(make_timestamp(created_at_millis * 1000)) * 4 + quarter(make_timestamp(created_at_millis * 1000)) AS q
    FROM rule_results
    WHERE rule_outcome = 'FLAG' AND user_token IS NOT NULL
        AND make_timestamp(created_at_millis * 1000) >= DATE '2019-01-01' AND make_timestamp(created_at_millis * 1000) < DATE '2021-04-01'),
losses AS (
    SELECT DISTINCT user_token, year(chargeback_created_at) * 4 + quarter(chargeback_created_at) - 1 AS q
    FROM chargebacks WHERE loss_cents > 0),
cases AS (
    SELECT user_token, q, CAST((user_token, q) IN (SELECT (user_token, q) FROM losses) AS INT) AS loss
    FROM (SELECT DISTINCT user_token, q FROM flags)),
patterns AS (
    SELECT DISTINCT user_token, q, rule_name AS rule_1, NULL AS rule_2, NULL AS rule_3 FROM flags
    UNION ALL
    SELECT DISTINCT a.user_token, a.q, a.rule_name, b.rule_name, NULL
    FROM flags a JOIN flags b ON a.user_token = b.user_token AND a.q = b.q AND (a.t, a.id) < (b.t, b.id)
    UNION ALL
    SELECT DISTINCT a.user_token, a.q, a.rule_name, b.rule_name, c.rule_name
    FROM flags a JOIN flags b ON a.user_token = b.user_token AND a.q = b.q AND (a.t, a.id) < (b.t, b.id)
    JOIN flags c ON b.user_token = c.user_token AND b.q = c.q AND (b.t, b.id) < (c.t, c.id))
SELECT rule_1, rule_2, rule_3, count(*) AS case_cnt, sum(loss) AS loss_case_cnt,
    sum(loss) / count(*) / (SELECT avg(loss) FROM cases) AS lift
FROM patterns JOIN cases USING (user_token, q)
GROUP BY ALL HAVING sum(loss) > 0 AND sum(loss) * 100 >= (SELECT sum(loss) FROM cases)
"""
