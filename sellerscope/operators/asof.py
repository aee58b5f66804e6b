"""The state of a key at the time of each fact, from the history of its changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the facts of one key and month are dealt.
SPREAD = 8


def _states(history: DataFrame, key: str, time: str, last_month) -> DataFrame:
    """What holds of each key from ``_from`` until before ``_to``, cut at the ends of months.

    Each month after a change begins with the state that the month before left, so no
    history of a key is ordered as a whole; only its months are.
    """
    columns = [c for c in history.columns if c != key]
    changes = history.where(F.col(key).isNotNull()).select(key, F.trunc(time, "month").alias("_month"), F.struct(*columns).alias("_state"))
    left = changes.groupBy(key, "_month").agg(F.max_by("_state", F.col("_state")[time]).alias("_state"))
    following = F.lead("_month").over(Window.partitionBy(key).orderBy("_month"))
    left = left.withColumn("_until", F.coalesce(following, F.lit(last_month))).withColumn("_month", F.add_months("_month", 1))
    months = F.explode(F.expr("sequence(_month, _until, interval 1 month)"))
    carried = left.where("_month <= _until").select(key, months.alias("_month"), "_state")
    rows = carried.withColumn("_from", F.col("_month").cast("timestamp_ntz")).unionByName(
        changes.withColumn("_from", F.col("_state")[time].cast("timestamp_ntz")))
    in_month = Window.partitionBy(key, "_month").orderBy("_from", F.col("_state")[time])
    return rows.withColumn("_to", F.lead("_from").over(in_month)).select(key, "_month", "_from", "_to", "_state.*")


def as_of(facts: DataFrame, key: str, time: str, histories: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """``facts`` with the columns of the latest row of each history on or before ``time``.

    A history is (rows, key, time) with at most one row for each key and time; its time
    is a date or a timestamp without zone. Where there is no such row, or the key is
    NULL, its columns are NULL. Facts meet histories by key, month and a part of the
    month's facts, so the busiest key is spread over many tasks, and both sides are
    joined by equal keys.
    """
    last_month = facts.agg(F.trunc(F.max(time), "month")).first()[0]
    part = F.pmod(F.xxhash64(*facts.columns), F.lit(SPREAD)).cast("int")
    found = facts.withColumn("_month", F.trunc(time, "month")).withColumn("_part", part)
    for number, (history, history_key, history_time) in enumerate(histories):
        states = _states(history, history_key, history_time, last_month)
        states = states.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        names = {c: f"_{c}_{number}" for c in (history_key, "_month", "_part", "_from", "_to")}
        states = states.withColumnsRenamed(names)
        held = (F.col(names["_from"]) <= F.col(time)) & (F.col(names["_to"]).isNull() | (F.col(time) < F.col(names["_to"])))
        same = [F.col(key) == F.col(names[history_key]), *[F.col(c) == F.col(names[c]) for c in ("_month", "_part")]]
        found = found.join(states, [*same, held], "left").drop(*names.values())
    return found.drop("_month", "_part")
