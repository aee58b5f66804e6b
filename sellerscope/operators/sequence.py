"""Pairs of neighbouring rows within a key, without one window over the whole key.

A window partitioned by the key alone puts all of one key's rows into one
task. Here rows are paired within each key and slot (such as a day), and
neighbours in different slots are found from the first and last row of every
slot, so a key's last step holds at most one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], value: str, slot: Column) -> DataFrame:
    """Every pair of rows that are neighbours in the order ``order`` within the
    same non-NULL ``key``: columns ``key``, ``from_<value>``, ``to_<value>``.

    ``order`` must make the order total (end it with a unique id), and
    ``slot`` must never fall while ``order`` rises.
    """
    names = [key, f"from_{value}", f"to_{value}"]
    rows = df.where(F.col(key).isNotNull()).select(key, *order, value, slot.alias("__slot"))
    within = Window.partitionBy(key, "__slot").orderBy(*order)
    inner = rows.select(key, F.lag(value).over(within).alias("__a"), F.col(value).alias("__b"),
                        F.row_number().over(within).alias("__n")).where("__n > 1")
    place = F.struct(*order)
    ends = rows.groupBy(key, "__slot").agg(F.min_by(value, place).alias("__b"), F.max_by(value, place).alias("__last"))
    slots = Window.partitionBy(key).orderBy("__slot")
    across = ends.select(key, F.lag("__last").over(slots).alias("__a"), "__b",
                         F.row_number().over(slots).alias("__n")).where("__n > 1")
    return inner.unionByName(across).select(key, "__a", "__b").toDF(*names)
