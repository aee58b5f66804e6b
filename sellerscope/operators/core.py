"""DataFrame operators the analyses are composed of.

Each takes and returns DataFrames and leaves the physical plan to Catalyst.
Aggregations are written so that Spark's partial (map-side) aggregation
absorbs hot sellers before any shuffle; joins are plain equi-joins, so
adaptive execution can pick broadcast or sort-merge from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope import config as C
from sellerscope.config import Period
from sellerscope.functions.expressions import (
    MONEY,
    col,
    in_period,
    in_period_ts,
    period_label,
    to_dollars,
)


def qualifies(currency: str = C.QUALIFYING_CURRENCY,
              product_text: str = C.QUALIFYING_PRODUCT_TEXT,
              span: Period = Period("window", C.QUALIFYING_START, C.QUALIFYING_END)) -> Column:
    """Whether a payment counts toward API volume: exact currency, ``is_gpv = 1``,
    product name containing ``product_text`` case-sensitively, recognized
    within ``span``. Where a tested column is NULL the answer is never true."""
    return ((F.col("currency_code") == F.lit(currency))
            & (F.col("is_gpv") == F.lit(1))
            & F.col("product_name").contains(product_text)
            & in_period("payment_trx_recognized_date", span))


def qualifying_payments(payments: DataFrame, **conditions) -> DataFrame:
    """Payments that count toward API volume (see :func:`qualifies`, which takes
    ``conditions``). Repeated rows stay. Every condition is a simple predicate that
    reaches the Parquet scan as a pushed filter."""
    return payments.where(qualifies(**conditions))


def cohort(qualifying: DataFrame, periods: Sequence[Period],
           key: str = "unit_token", date: str = "payment_trx_recognized_date") -> DataFrame:
    """Distinct (seller, period label) pairs; dates in no period give a NULL
    label. A NULL seller is kept as its own pair."""
    return qualifying.select(F.col(key), period_label(date, periods).alias("batch")).distinct()


@dataclass(frozen=True)
class Measure:
    """A cents column summed per period: ``time`` decides the period, and a
    ``timestamp`` time uses date-only bounds (see ``in_period_ts``)."""

    value: str
    suffix: str
    periods: Sequence[Period]
    time: str
    timestamp: bool = False


def period_sums(facts: DataFrame, key: str, measures: Sequence[Measure],
                extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``key`` with one conditional sum per (measure, period).

    Output columns are ``<period label><suffix>`` in measure, then period
    order, in exact dollars. A row adds its value when its time lies in the period and
    0 otherwise, so a seller with rows only outside every period gets 0 and a
    column is NULL only when every value it sums is NULL. Cents are summed as
    integers (the cheap, codegen'd path) and converted to dollars once.
    ``extra`` maps further output names to aggregates computed in the same
    pass and kept as they are.
    """
    aggs, names = [], []
    for m in measures:
        for p in m.periods:
            cond = in_period_ts(m.time, p) if m.timestamp else in_period(m.time, p)
            name = f"{p.label}{m.suffix}"
            aggs.append(F.sum(F.when(cond, F.col(m.value)).otherwise(F.lit(0))).alias(name))
            names.append(name)
    extra = extra or {}
    summed = facts.groupBy(key).agg(*aggs, *[c.alias(n) for n, c in extra.items()])
    return summed.select(F.col(key), *[to_dollars(n).alias(n) for n in names], *extra)


def keep_keys(facts: DataFrame, keys: DataFrame, fact_key: str, key: str) -> DataFrame:
    """Rows of ``facts`` whose key equals a non-NULL key of ``keys`` (semi join)."""
    k = keys.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return facts.join(k, F.col(fact_key) == F.col("__k"), "left_semi")


def latest_per_key(rows: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows at their key's greatest non-NULL ``ts``; ties all kept.

    Written as a grouped max joined back on (keys, ts) rather than a ranking
    window: the max is partially aggregated, and the join hashes on keys and
    time together, so one key with a huge history is not funnelled into one
    task.
    """
    timed = rows.where(F.col(ts).isNotNull())
    renamed = {k: f"__k{i}" for i, k in enumerate(keys)}
    latest = timed.groupBy(*keys).agg(F.max(ts).alias("__latest"))
    for k, r in renamed.items():
        latest = latest.withColumnRenamed(k, r)
    cond = F.col(ts) == F.col("__latest")
    for k, r in renamed.items():
        cond = cond & (F.col(k) == F.col(r))
    return timed.join(latest, cond, "inner").drop("__latest", *renamed.values())


def money_sum(c, name: str | None = None) -> Column:
    """``sum`` of a dollar column as ``decimal(38,2)``; NULLs skipped, NULL
    when every value is NULL."""
    return F.sum(col(c)).cast(MONEY).alias(name or c)


def ordered(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort with NULLs last on every key."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
