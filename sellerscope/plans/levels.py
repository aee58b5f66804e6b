"""Lasting changes of a seller's weekly volume, as after a takeover, a failure or sudden growth."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.functions.expressions import week_start
from sellerscope.sources.tables import read_input

#: Mondays of the first and the last week that count.
FIRST_WEEK, LAST_WEEK = dt.date(2018, 12, 31), dt.date(2021, 6, 21)
#: Weeks that a level lasts at least.
LEAST_WEEKS = 4
#: Price of a shift, in units of ln(weeks) times the variance between neighbouring weeks.
SHIFT_PRICE = 3.0
#: Costs that differ by less than this share of the whole variation count as equal.
SAME_COST = 1e-9


def cheapest_levels(weeks: np.ndarray, first: np.ndarray, least: int = LEAST_WEEKS) -> tuple[np.ndarray, np.ndarray]:
    """Cut many series into levels at once.

    ``weeks`` has a series in each row, which begins at column ``first`` and ends with
    the last one. A cut costs the squared differences from the mean of each level and
    a price for every shift. Returned is, for each row and column, where the next level
    begins if one begins there (the number of columns: none does), and the number of shifts from there on.

    From the last week backwards, the cheapest cut of what follows each week is kept, so
    every pair of weeks is looked at once. Of equally cheap cuts the one with the fewest and then the earliest shifts is taken.
    """
    rows, width = weeks.shape
    length, own = width - first, np.arange(width) >= first[:, None]
    centred = np.where(own, weeks - (np.where(own, weeks, 0).sum(1) / length)[:, None], 0.0)
    sums, squares = (np.pad(np.cumsum(x, 1), ((0, 0), (1, 0))) for x in (centred, centred**2))
    steps = np.where(own[:, :-1], np.diff(centred, axis=1), 0.0)
    price = SHIFT_PRICE * np.log(length) * (steps**2).sum(1) / (2 * np.maximum(length - 1, 1))
    slack = SAME_COST * squares[:, -1]

    cost, shifts, following = np.full((rows, width + 1), np.inf), np.zeros((rows, width + 1), int), np.full((rows, width + 1), width)
    cost[:, width], shifts[:, width] = -price, -1  # no shift leads to the end
    each = np.arange(rows)
    for start in range(width - least, -1, -1):
        ends = np.arange(start + least, width + 1)
        inside = sums[:, ends] - sums[:, start, None]
        total = squares[:, ends] - squares[:, start, None] - inside**2 / (ends - start) + (price[:, None] + cost[:, ends])
        equal = total <= (total.min(1) + slack)[:, None]
        taken = np.where(equal, shifts[:, ends], width).argmin(1)
        cost[:, start], shifts[:, start], following[:, start] = total[each, taken], shifts[each, ends[taken]] + 1, ends[taken]
    return following, shifts


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = (LAST_WEEK - FIRST_WEEK).days // 7 + 1
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            lists = part.column("weeks")
            row, week = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            cents = np.zeros((part.num_rows, width), np.int64)
            cents[row, week] = part.column("cents").flatten().to_numpy()
            first = np.full(part.num_rows, width)
            np.minimum.at(first, row, week)
            following, _ = cheapest_levels(cents, first)
            until = np.pad(np.cumsum(cents, 1), ((0, 0), (1, 0)))

            found, open_rows, begin = [], np.arange(part.num_rows), first
            while len(open_rows):
                shift = following[open_rows, begin]
                more = shift < width
                open_rows, begin, shift = open_rows[more], begin[more], shift[more]
                end = following[open_rows, shift]
                before, after = ((until[open_rows, b] - until[open_rows, a]) / (100 * (b - a)) for a, b in ((begin, shift), (shift, end)))
                found.append((open_rows, shift, before, after))
                begin = shift
            rows, shift, before, after = map(np.concatenate, zip(*found))
            days = pa.array(np.datetime64(FIRST_WEEK) + 7 * shift, pa.date32())
            yield pa.RecordBatch.from_arrays([part.column("user_token").take(pa.array(rows)), days, pa.array(before), pa.array(after)],
                                             ["user_token", "week_start", "level_before", "level_after"])


def build_volume_level_shifts(seller_daily: DataFrame) -> DataFrame:
    """One row per shift of a seller's weekly volume to a new level: its first Monday and the mean weekly dollars before and after.

    Days are summed to weeks before sellers are brought together, so a seller is one row of
    at most as many numbers as there are weeks, however many rows it has. Weeks without rows count as 0.
    """
    monday = week_start("payment_trx_recognized_date")
    weeks = seller_daily.where(monday.between(F.lit(FIRST_WEEK), F.lit(LAST_WEEK)) & F.col("user_token").isNotNull()).groupBy(
        "user_token", (F.datediff(monday, F.lit(FIRST_WEEK)) / 7).cast("int").alias("week")).agg(
        F.coalesce(F.sum("gpv_payment_amount_base_unit_usd"), F.lit(0)).alias("cents"))
    series = weeks.groupBy("user_token").agg(F.collect_list(F.struct("week", "cents")).alias("x"))
    series = series.select("user_token", F.col("x.week").alias("weeks"), F.col("x.cents").alias("cents"))
    return series.mapInArrow(_shifts, "user_token string, week_start date, level_before double, level_after double")


def volume_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_volume_level_shifts(read_input(spark, data_dir, "seller_daily"))
