"""How sellers' credit risk ratings move between consecutive reviews, the
long-run rating mix those moves imply, and which triggers change ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.config import RATING_LEVELS
from sellerscope.functions.expressions import rating_ordinal, safe_ratio
from sellerscope.operators.sequence import consecutive_pairs
from sellerscope.sources.tables import read_input


def rating_transitions(risk_reviews: DataFrame) -> DataFrame:
    """(user_token, from_sqrr, to_sqrr) for each pair of consecutive timed
    reviews of a seller, ordered by update time, then review id."""
    timed = risk_reviews.where(F.col("updated_at").isNotNull()).select(
        "user_token", "updated_at", "review_id", rating_ordinal("credit_risk_rating").alias("sqrr"))
    return consecutive_pairs(timed, "user_token", ["updated_at", "review_id"], "sqrr", F.to_date("updated_at"))


def build_rating_transition_counts(risk_reviews: DataFrame) -> DataFrame:
    """Transitions counted per (from, to) rating; NULL is a value of its own."""
    return rating_transitions(risk_reviews).groupBy("from_sqrr", "to_sqrr").agg(
        F.count(F.lit(1)).alias("pair_cnt"))


def stationary_shares(counts: np.ndarray) -> np.ndarray:
    """Where repeated moves with these transition counts lead from a uniform mix.

    A rating that is never left keeps its share. The chain that moves only every
    other time has the same limit and never swings, so squaring its matrix 64
    times gives that limit.
    """
    n = len(counts)
    out = counts.sum(axis=1, keepdims=True)
    moves = np.where(out > 0, counts / np.maximum(out, 1), np.eye(n))
    moves = (moves + np.eye(n)) / 2
    for _ in range(64):
        moves = moves @ moves
        moves /= moves.sum(axis=1, keepdims=True)
    return moves.mean(axis=0)


def build_rating_steady_state(risk_reviews: DataFrame) -> DataFrame:
    """Long-run share of each rating 1..5 under the observed transition
    probabilities, starting from a uniform mix. The transitions are counted
    on the cluster; only the 5 x 5 count matrix reaches the one task that
    solves for the distribution. Without transitions all shares are equal."""
    n = len(RATING_LEVELS)

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((n, n))
        np.add.at(counts, (pairs["from_sqrr"].to_numpy(int) - 1, pairs["to_sqrr"].to_numpy(int) - 1), pairs["pair_cnt"])
        return pd.DataFrame({"sqrr": range(1, n + 1), "transition_cnt": counts.sum(axis=1).astype(int),
                             "share": stationary_shares(counts)})

    counts = build_rating_transition_counts(risk_reviews).where("from_sqrr is not null and to_sqrr is not null")
    ratings = F.col("id").cast("int")
    every = risk_reviews.sparkSession.range(1, n + 1).select(
        ratings.alias("from_sqrr"), ratings.alias("to_sqrr"), F.lit(0).cast("long").alias("pair_cnt"))
    return counts.unionByName(every).groupBy(F.lit(0).alias("g")).applyInPandas(
        solve, "sqrr int, transition_cnt long, share double")


def rating_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rating_transition_counts(read_input(spark, data_dir, "risk_reviews"))


def rating_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rating_steady_state(read_input(spark, data_dir, "risk_reviews"))


def build_review_outcomes(rating_decisions: DataFrame) -> DataFrame:
    """What the decisions of each month and trigger did to sellers' ratings.

    A decision is compared with the last one before it that gave its seller a known
    rating, in whatever case and month. A seller's decisions are made by
    people, one review at a time, so even the busiest has few to put in order.
    """
    before = Window.partitionBy("user_token").orderBy("decided_at", "decision_id").rowsBetween(Window.unboundedPreceding, -1)
    rated = rating_decisions.withColumn("sqrr", rating_ordinal("credit_risk_rating"))
    moves = rated.select(F.trunc("decided_at", "month").alias("month"), "trigger_name", "sqrr",
                         F.last("sqrr", ignorenulls=True).over(before).alias("earlier"))
    counts = {
        "unrated_cnt": F.col("sqrr").isNull(), "first_cnt": F.col("sqrr").isNotNull() & F.col("earlier").isNull(),
        "raised_cnt": F.col("sqrr") > F.col("earlier"), "lowered_cnt": F.col("sqrr") < F.col("earlier"), "same_cnt": F.col("sqrr") == F.col("earlier")}
    found = moves.groupBy("month", "trigger_name").agg(F.count(F.lit(1)).alias("decision_cnt"), *[F.count_if(c).alias(n) for n, c in counts.items()])
    return found.withColumn("raised_share", safe_ratio("raised_cnt", F.col("raised_cnt") + F.col("lowered_cnt") + F.col("same_cnt")))


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_review_outcomes(read_input(spark, data_dir, "rating_decisions"))


REVIEW_OUTCOMES_SQL = """
WITH r AS (
    SELECT *, nullif(list_position(['MINIMAL', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], credit_risk_rating), 0) AS sqrr FROM rating_decisions),
m AS (
    SELECT CAST(date_trunc('month', decided_at) AS DATE) AS month, trigger_name, sqrr,
        (SELECT arg_max(b.sqrr, (b.decided_at, b.decision_id)) FROM r b
         WHERE b.user_token = r.user_token AND b.sqrr IS NOT NULL AND (b.decided_at, b.decision_id) < (r.decided_at, r.decision_id)) AS earlier
    FROM r)
SELECT month, trigger_name, count(*) AS decision_cnt, count(*) FILTER (sqrr IS NULL) AS unrated_cnt,
    count(*) FILTER (sqrr IS NOT NULL AND earlier IS NULL) AS first_cnt, count(*) FILTER (sqrr > earlier) AS raised_cnt,
    count(*) FILTER (sqrr < earlier) AS lowered_cnt, count(*) FILTER (sqrr = earlier) AS same_cnt,
    count(*) FILTER (sqrr > earlier) / nullif(count(*) FILTER (sqrr IS NOT NULL AND earlier IS NOT NULL), 0) AS raised_share
FROM m GROUP BY month, trigger_name
"""
