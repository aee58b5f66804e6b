"""What was known at a time, and top shares, against SQL and made-up cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellerscope.operators.asof import as_of
from sellerscope.plans import histories, histories_sql
from sellerscope.sources.tables import read_input
from tests.compare import assert_same, duck_connection

CASES = [(histories.payment_rating_history, histories_sql.PAYMENT_RATING_HISTORY_SQL),
         (histories.exposure_concentration, histories_sql.EXPOSURE_CONCENTRATION_SQL)]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, tables, query, sql):
    data = os.path.join(root, tables)
    assert_same(query(spark, data), duck_connection(data), sql)


def test_later_changes_alter_no_earlier_fact(spark):
    """Made-up facts at, just before and long after changes, also across months and at their first instant."""
    times = [dt.datetime(2020, 1, 31, 23, 59, 59), dt.datetime(2020, 2, 1), dt.datetime(2020, 2, 1, 0, 0, 1), dt.datetime(2020, 6, 15), dt.datetime(2021, 12, 31)]
    facts = spark.createDataFrame([(k, t) for k in ("A", "B", None) for t in times], "key string, at timestamp_ntz")
    changes = [("A", times[1], 1), ("A", times[3], 2), (None, times[0], 9), ("C", times[0], 8), ("A", dt.datetime(2030, 1, 1), 7)]
    history = spark.createDataFrame(changes, "of string, since timestamp_ntz, state int")
    found = {(r["key"], r["at"]): r["state"] for r in as_of(facts, "key", "at", [(history, "of", "since")]).collect()}
    assert [found["A", t] for t in times] == [None, 1, 1, 2, 2]
    assert len(found) == 15 and all(found[k, t] is None for k in ("B", None) for t in times)


def test_the_busiest_seller_is_spread(spark, root):
    """No combination of the columns that facts meet histories by holds most of the busiest seller's payments."""
    payments = read_input(spark, os.path.join(root, "sf0.01"), "payments").select("payment_id", "unit_token", "payment_created_at").distinct()
    busiest = payments.where("unit_token is not null").groupBy("unit_token").count().orderBy(F.desc("count")).first()
    part = F.pmod(F.xxhash64(*payments.columns), F.lit(8))
    parts = payments.where(F.col("unit_token") == busiest["unit_token"]).groupBy(F.trunc("payment_created_at", "month"), part).count()
    assert parts.agg(F.max("count")).first()[0] < busiest["count"] / 50


def test_equal_exposures_share_the_top(spark):
    day = dt.date(2021, 3, 29)
    rows = [(f"S{i}", day, Decimal("5.00")) for i in range(30)] + [("T", day, Decimal("50.00")), ("T", day, Decimal("49.00")), ("U", day, None), ("V", day, Decimal(0))]
    snapshots = spark.createDataFrame(rows, "user_token string, cohort_date date, non_delivery_exposure decimal(20,2)")
    got = {r["top_pct"]: (r["exposed_cnt"], r["top_cnt"], r["top_dllr"]) for r in histories.build_exposure_concentration(snapshots).collect()}
    assert got == {1: (31, 1, Decimal("50.00")), 5: (31, 2, Decimal("55.00")), 10: (31, 4, Decimal("65.00"))}
    assert histories.build_exposure_concentration(snapshots.limit(0)).count() == 0
