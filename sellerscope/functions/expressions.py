"""Column expressions shared by the analyses.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF. Times are handled as
``TIMESTAMP_NTZ`` and dates, so no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerscope.config import BAND_EDGES, BAND_LABELS, RATING_LEVELS, Period

MONEY = "decimal(38,2)"
_CENT = Decimal("0.01")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_period(date, period: Period) -> Column:
    """Date test, both ends included."""
    return col(date).between(F.lit(period.start), F.lit(period.end))


def midnight(day: dt.date) -> Column:
    """00:00:00 of a calendar day as a ``TIMESTAMP_NTZ`` literal. A Python
    ``datetime`` literal would be a zoned ``TIMESTAMP``, and comparing it with
    an NTZ column converts the column through the session time zone."""
    return F.lit(day).cast("timestamp_ntz")


def in_period_ts(ts, period: Period) -> Column:
    """Timestamp test with date-only bounds: from 00:00:00 on the first day
    to exactly 00:00:00 on the last day, both included. Later times on the
    last day fall outside, as a date-bounded ``BETWEEN`` on a timestamp does."""
    return col(ts).between(midnight(period.start), midnight(period.end))


def period_label(date, periods: Iterable[Period]) -> Column:
    """Label of the first period containing the date, else NULL."""
    expr = None
    for p in periods:
        cond = in_period(date, p)
        expr = F.when(cond, F.lit(p.label)) if expr is None else expr.when(cond, F.lit(p.label))
    return expr


def half_year_label(date) -> Column:
    """Calendar half-year of a date, e.g. '2020H2'."""
    d = col(date)
    return F.concat(F.year(d).cast("string"), F.when(F.month(d) <= 6, F.lit("H1")).otherwise(F.lit("H2")))


def quarter_label(date) -> Column:
    """Calendar quarter of a date, e.g. '2020Q3'."""
    d = col(date)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def to_dollars(cents) -> Column:
    """Integer cents as exact dollars, ``decimal(38,2)``; NULL stays NULL."""
    return (col(cents).cast("decimal(20,0)") * F.lit(_CENT)).cast(MONEY)


def pick_period(label, column_by_period: Mapping[str, Column | str]) -> Column:
    """The value of the wide column matching the row's period label."""
    expr = None
    for p, c in column_by_period.items():
        cond = col(label) == F.lit(p)
        expr = F.when(cond, col(c)) if expr is None else expr.when(cond, col(c))
    return expr


def only_in_period(label, period_label_value: str, value) -> Column:
    """The value on rows of one period, NULL on all others."""
    return F.when(col(label) == F.lit(period_label_value), col(value))


def annualized_band(volume, periods_per_year: int,
                    edges=BAND_EDGES, labels=BAND_LABELS) -> Column:
    """Size band of ``volume * periods_per_year``. Edges belong to the higher
    band; values below the first edge (negative ones too) take the lowest;
    NULL volume gives NULL."""
    v = col(volume) * F.lit(periods_per_year)
    expr = F.when(v < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(v < F.lit(edge), F.lit(label))
    return expr.when(v >= F.lit(edges[-1]), F.lit(labels[-1]))


def share_above(part, total, threshold: float = 0.5) -> Column:
    """1 when ``part / total`` is strictly above ``threshold``, computed exactly
    on decimals; 0 otherwise, including NULL operands and a zero total.

    The ratio test is rewritten sign-aware so no decimal division (which Spark
    rounds to six places) is needed: for a positive total it is
    ``part > threshold * total``, for a negative one ``part < threshold * total``.
    """
    p, t = col(part), col(total)
    th = F.lit(Decimal(str(threshold)))
    above = F.when(t > 0, p > th * t).when(t < 0, p < th * t)
    return F.when(above, F.lit(1)).otherwise(F.lit(0)).cast("int")


def rating_ordinal(rating, levels=RATING_LEVELS) -> Column:
    """Rating label as its ordinal 1..n, matched exactly; anything else NULL."""
    r = col(rating)
    expr = F.when(r == F.lit(levels[0]), F.lit(1))
    for i, lv in enumerate(levels[1:], start=2):
        expr = expr.when(r == F.lit(lv), F.lit(i))
    return expr.cast("int")


def millis_to_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session
    time zone (integer day arithmetic from 1970-01-01)."""
    days = F.floor(col(ms) / F.lit(86400000)).cast("int")
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days)


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", col(ms), midnight(dt.date(1970, 1, 1)))


def week_start(date) -> Column:
    """Monday that starts the week containing the date."""
    return F.trunc(col(date), "week")


def ratio_bps(numerator, denominator) -> Column:
    """numerator / denominator * 10000 as a double; NULL when either is NULL
    or the denominator is zero. Both are cast to double before dividing."""
    den = col(denominator).cast("double")
    return F.try_divide(col(numerator).cast("double"), F.when(den != 0, den)) * F.lit(10000.0)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL on a NULL or zero denominator."""
    den = col(denominator).cast("double")
    return F.try_divide(col(numerator).cast("double"), F.when(den != 0, den))
