"""How far rates could differ by chance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.functions.expressions import ratio_bps
from sellerscope.plans.halfyear import hy_trend

#: Redraws of the sellers of each group, the first of which is the group as it is. The share of redraws below a bound is then right to about 0.3 points.
REDRAWS = 3000
#: Redraws whose sums travel in one row.
ROW_REDRAWS = 100
#: Smallest number of sellers for which bounds are given.
LEAST_SELLERS = 20
_GROUP = ["batch", "annualized_gpv_band"]
_MEASURES = ["gpv", "cb", "loss"]


def _weights(hashes: np.ndarray, redraws: int) -> np.ndarray:
    """How often each redraw takes each seller: Poisson numbers of mean 1 that depend on the seller's hash alone.

    Drawing that way needs no list of the group's sellers, so every task redraws its own. The first column is 1: the group as it is.
    """
    x = hashes.view(np.uint64)[:, None] + np.arange(redraws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the mixing steps of SplitMix64
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    drawn = np.searchsorted(chances, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right")
    drawn[:, 0] = 1
    return drawn


def _redrawn_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group in a task the number and the summed cents of its sellers, in every redraw."""
    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            weights = _weights(part.column("hash").to_numpy(), REDRAWS)
            values = np.stack([np.ones(part.num_rows, np.int64), *(part.column(m).to_numpy() for m in _MEASURES)])
            groups = list(zip(*(part.column(c).to_pylist() for c in _GROUP)))
            for group in set(groups):
                rows = np.array([g == group for g in groups])
                sums[group] = sums.get(group, 0) + values[:, rows] @ weights[rows]
    rows = REDRAWS // ROW_REDRAWS
    for group, found in sums.items():
        lists = pa.array(list(found.reshape(4, rows, ROW_REDRAWS).swapaxes(0, 1).reshape(rows, -1)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*(pa.array([g] * rows, pa.string()) for g in group), pa.array(range(rows), pa.int32()), lists], [*_GROUP, "part", "sums"])


def _added(key: tuple, parts: pa.Table) -> pa.Table:
    """The sums of all tasks for one group and some redraws, as a row for each redraw."""
    sums = sum(np.asarray(chunk.flatten()).reshape(-1, 4, ROW_REDRAWS).sum(0) for chunk in parts.column("sums").chunks)
    same = [pa.array([k.as_py()] * ROW_REDRAWS, k.type) for k in key[:2]]
    redraws = key[2].as_py() * ROW_REDRAWS + np.arange(ROW_REDRAWS)
    return pa.Table.from_arrays([*same, pa.array(redraws), *map(pa.array, sums)], [*_GROUP, "redraw", "sellers", *_MEASURES])


def build_rate_intervals(trend: DataFrame) -> DataFrame:
    """Chargeback and loss rates of each half-year and volume band, with bounds of the middle 95 % of what redrawn sellers give.

    ``trend`` has a row per seller and half-year. All redraws are summed in one pass over it; only
    sums of whole groups leave a task. Rates are in basis points of volume.
    """
    cents = [F.coalesce((F.col(f"{m}_dllr") * 100).cast("long"), F.lit(0)).alias(m) for m in _MEASURES]
    rows = trend.where("gpv_dllr > 0").select(*_GROUP, F.xxhash64("unit_token", "batch").alias("hash"), *cents)
    parts = rows.mapInArrow(_redrawn_sums, "batch string, annualized_gpv_band string, part int, sums array<long>")
    sums = parts.groupBy(*_GROUP, "part").applyInArrow(
        _added, "batch string, annualized_gpv_band string, redraw long, sellers long, gpv long, cb long, loss long")
    rates = sums.select(*_GROUP, "sellers", (F.col("redraw") == 0).alias("actual"), *(ratio_bps(m, "gpv").alias(m) for m in _MEASURES[1:]))
    columns = [F.max(F.when(F.col("actual"), F.col("sellers"))).alias("seller_cnt")]
    for measure in _MEASURES[1:]:
        columns.append(F.max(F.when(F.col("actual"), F.col(measure))).alias(f"{measure}_rate"))
        bounds = F.percentile(F.when(~F.col("actual"), F.col(measure)), F.array(F.lit(0.025), F.lit(0.975)))
        columns += [bounds[i].alias(f"{measure}_{end}") for i, end in enumerate(("low", "high"))]
    found = rates.groupBy(*_GROUP).agg(*columns)
    return found.select(*(F.when(F.col("seller_cnt") >= LEAST_SELLERS, F.col(c)).alias(c) if c.endswith(("_low", "_high")) else c for c in found.columns))


def rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rate_intervals(hy_trend(spark, data_dir))
