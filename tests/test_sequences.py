"""Level shifts against trying every cut, flag sequences and overdue reviews against SQL."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerscope.plans import levels, sequences
from sellerscope.sources.tables import read_input
from sellerscope.streaming import overdue
from tests.compare import assert_same, duck_connection


def cheapest_by_trying_all(series: list[int]) -> list[int]:
    """Where new levels begin, from every possible cut into levels of at least four weeks."""
    n = len(series)
    price = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / 2 / max(1, n - 1)
    found = []
    for k in range(n // 4 + 1):
        for cut in itertools.combinations(range(4, n - 3), k):
            parts = [series[a:b] for a, b in zip((0, *cut), (*cut, n))]
            if k == 0 or min(map(len, parts)) >= 4:
                cost = sum(sum(x * x for x in p) - sum(p) ** 2 / len(p) for p in parts) + k * price
                found.append((round(cost, 6), k, cut))
    return list(min(found)[2])


def made_up_series() -> list[list[int]]:
    random = np.random.default_rng(5)
    steps = [[*random.integers(0, 4, random.integers(1, 10)), *(20 + random.integers(0, 4, random.integers(1, 10)))] for _ in range(60)]
    spikes = [[0] * i + [9] + [0] * (17 - i) for i in range(18)]  # many cuts cost the same
    return [*[[int(x) for x in s] for s in steps], *spikes, [7] * 18, [0] * 9, [5], [0, 0, 0, 0, 8, 8, 8, 8, 0, 0, 0, 0, 8, 8, 8, 8]]


def test_levels_are_the_cheapest(spark):
    made_up, rows, want = made_up_series(), [], set()
    for i, series in enumerate(made_up):
        start = levels.LAST_WEEK - dt.timedelta(weeks=len(series) - 1)
        weeks = [start + dt.timedelta(weeks=w) for w in range(len(series))]
        for w, x in zip(weeks, series):  # in two parts, on different days; weeks without volume have no row after the first
            if x or w == start:
                rows += [(str(i), w, 100 * x - 50), (str(i), w + dt.timedelta(days=6), 50), (str(i), w, None)]
        cuts = cheapest_by_trying_all(series)
        for a, b, c in zip((0, *cuts), cuts, (*cuts[1:], len(series))):
            want.add((str(i), weeks[b], round(np.mean(series[a:b]), 9), round(np.mean(series[b:c]), 9)))
    rows += [("early", levels.FIRST_WEEK - dt.timedelta(days=1), 10**9), ("late", levels.LAST_WEEK + dt.timedelta(days=7), 10**9), (None, levels.LAST_WEEK, 5)]
    daily = spark.createDataFrame(rows, "user_token string, payment_trx_recognized_date date, gpv_payment_amount_base_unit_usd long")
    got = [(r[0], r[1], round(r[2], 9), round(r[3], 9)) for r in levels.build_volume_level_shifts(daily).collect()]
    assert len(want) > 30 and len(got) == len(want) and set(got) == want
    assert levels.build_volume_level_shifts(daily.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_flag_sequences_match_sql(spark, root, tables):
    data = os.path.join(root, tables)
    assert_same(sequences.rules_before_loss(spark, data), duck_connection(data), sequences.RULES_BEFORE_LOSS_SQL)


def test_sequences_without_flags(spark, root):
    data = os.path.join(root, "odd")
    results, chargebacks = read_input(spark, data, "rule_results"), read_input(spark, data, "chargebacks")
    assert sequences.build_rules_before_loss(results.limit(0), chargebacks).count() == 0
    assert sequences.build_rules_before_loss(results, chargebacks.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_alerts_in_any_split(spark, root, scratch_dir, tables):
    """Snapshots and decisions come in parts and in no order, with a restart in between."""
    src, data, out = os.path.join(root, tables), os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    for part in range(2):
        for name in ("exposure_snapshots", "rating_decisions"):
            rows = read_input(spark, src, name)
            rows = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part)
            rows.repartition(2).write.mode("append").parquet(os.path.join(data, f"{name}.parquet"))
        found = overdue.overdue_alerts(spark, data, out, max_files_per_trigger=1)
    assert_same(found, duck_connection(src), overdue.REVIEW_OVERDUE_ALERTS_SQL)
    sent = overdue.sent_alerts(out)
    before = sent.read(spark).count()
    overdue.overdue_alerts(spark, data, out)
    again = sent.read(spark)
    assert again.count() == before == again.select("user_token", "alert_date").distinct().count()
    assert found.join(again, ["user_token", "alert_date"], "left_anti").count() == 0


def test_one_alert_for_each_waiting(spark):
    day = dt.date(2020, 1, 1)
    after = lambda n: day + dt.timedelta(days=n)
    exposed = [("A", after(n), Decimal(n + 1)) for n in (0, 364, 365, 366, 800)] + [("B", after(n), Decimal(5)) for n in (0, 400, 700)] + [("C", day, Decimal(1))]
    decided = [("A", after(400)), ("B", after(0)), ("B", after(400)), ("D", day)]
    found = overdue.alerts_of(spark.createDataFrame(exposed, "user_token string, day date, presale_dllr decimal(20,2)"),
                              spark.createDataFrame(decided, "user_token string, day date"))
    assert sorted(map(tuple, found.collect())) == [("A", after(365), None, Decimal(366)), ("A", after(800), after(400), Decimal(801))]
