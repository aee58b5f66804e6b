"""Periods, size bands, rating levels and the two analysis presets.

Every constant that decides a result lives here, so a team can re-run the
analysis for other periods or thresholds without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Period:
    """A labelled calendar span; both ends are included."""

    label: str
    start: dt.date
    end: dt.date


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def half_year(year: int, half: int) -> Period:
    """Calendar half-year, e.g. ``half_year(2020, 2)`` is 2020H2."""
    if half == 1:
        return Period(f"{year}H1", dt.date(year, 1, 1), dt.date(year, 6, 30))
    return Period(f"{year}H2", dt.date(year, 7, 1), dt.date(year, 12, 31))


def quarter(year: int, q: int) -> Period:
    """Calendar quarter, e.g. ``quarter(2021, 1)`` is 2021Q1."""
    start = dt.date(year, 3 * q - 2, 1)
    nxt = dt.date(year + (q == 4), 1 if q == 4 else 3 * q + 1, 1)
    return Period(f"{year}Q{q}", start, nxt - dt.timedelta(days=1))


def half_years(first: tuple[int, int], last: tuple[int, int]) -> list[Period]:
    """All half-years from ``first`` to ``last`` inclusive, as (year, half)."""
    out, (y, h) = [], first
    while (y, h) <= last:
        out.append(half_year(y, h))
        y, h = (y, 2) if h == 1 else (y + 1, 1)
    return out


def quarters(first: tuple[int, int], last: tuple[int, int]) -> list[Period]:
    """All quarters from ``first`` to ``last`` inclusive, as (year, quarter)."""
    out, (y, q) = [], first
    while (y, q) <= last:
        out.append(quarter(y, q))
        y, q = (y, q + 1) if q < 4 else (y + 1, 1)
    return out


# Qualifying payments: USD, counted toward volume, product name containing
# "API" (case-sensitive substring), recognized in this window.
QUALIFYING_CURRENCY = "USD"
QUALIFYING_PRODUCT_TEXT = "API"
QUALIFYING_START = _d("2019-01-01")
QUALIFYING_END = _d("2021-06-30")

# Annualized volume bands: lower edges in dollars and their labels. A value on
# an edge takes the higher band; anything below the first edge (negative
# included) is in the lowest band.
BAND_EDGES = (100000, 250000, 1000000, 2000000)
BAND_LABELS = ("0.<100k", "1.100k - 250k", "2.250k - 1M", "3.1M - 2M", "4.over 2M")

# Credit risk ratings and their ordinal (the "sqrr" number), matched exactly.
RATING_LEVELS = ("MINIMAL", "LOW", "MEDIUM", "HIGH", "CRITICAL")

# Share of API volume above which a seller is flagged as API-heavy.
API_SHARE_THRESHOLD = 0.5

# Weeks per year used to annualize a mean weekly count.
WEEKS_PER_YEAR = 52

# Rule results window of the quarter analysis, in epoch milliseconds (UTC):
# 2021-01-01 00:00:00.000 to 2021-03-31 00:00:00.000, both included.
RULE_WINDOW_MILLIS = (1609459200000, 1617148800000)

# Bands counted by the "large sellers" rule-volume variant.
LARGE_BANDS = ("2.250k - 1M", "3.1M - 2M", "4.over 2M")


@dataclass(frozen=True)
class HalfYearPreset:
    """Constants of the half-year analysis."""

    batches: tuple[Period, ...] = tuple(half_years((2019, 1), (2021, 1)))
    # First quarter of 2021 as the half-year volume columns define it: the
    # volume columns end on 30 March, chargebacks and losses on 31 March.
    q1_volume: Period = Period("2021Q1", _d("2021-01-01"), _d("2021-03-30"))
    q1_chargebacks: Period = Period("2021Q1", _d("2021-01-01"), _d("2021-03-31"))
    q1_batch: str = "2021H1"
    periods_per_year: int = 2
    large_seller_dllr: int = 1000000


@dataclass(frozen=True)
class QuarterPreset:
    """Constants of the quarter analysis."""

    batches: tuple[Period, ...] = (quarter(2019, 1), quarter(2021, 1))
    periods_per_year: int = 4
    # Exposure snapshot date used for each quarter (the last Monday in it).
    snapshot_dates: dict = field(
        default_factory=lambda: {"2019Q1": _d("2019-03-25"), "2021Q1": _d("2021-03-29")}
    )


HALF_YEAR = HalfYearPreset()
QUARTER = QuarterPreset()

# Half-year labels used by reports that span the whole data history.
ALL_HALF_YEARS = tuple(half_years((2018, 2), (2021, 2)))


@dataclass(frozen=True)
class ScaledPeriod(Period):
    """A period with the factor that makes its volume a year's."""

    per_year: int = 1


# Years beside a half-year and a quarter, for a look at the long run and the latest state.
MIXED_PERIODS = (
    ScaledPeriod("2019", _d("2019-01-01"), _d("2019-12-31"), 1),
    ScaledPeriod("2020", _d("2020-01-01"), _d("2020-12-31"), 1),
    ScaledPeriod("2021H1", _d("2021-01-01"), _d("2021-06-30"), 2),
    ScaledPeriod("2021Q1", _d("2021-01-01"), _d("2021-03-31"), 4),
)
