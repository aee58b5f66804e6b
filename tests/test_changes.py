"""Tables kept by changes and summaries: any order, split and repetition of the loads must give the recomputed result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from sellerscope.plans.halfyear import trend_from_inputs
from sellerscope.sources.schemas import CHARGEBACKS, PAYMENT_CHANGES, PAYMENTS, SELLER_DAILY
from sellerscope.sources.tables import read_input
from sellerscope.streaming import sketches, trend
from tests.compare import duck_connection


#: Exact numbers of sellers in every span of months, and of those there in both its first and its last month.
SPANS_SQL = """
WITH used AS (
    SELECT DISTINCT product_name, CAST(date_trunc('month', payment_trx_recognized_date) AS DATE) AS month, unit_token
    FROM payments WHERE currency_code = 'USD' AND is_gpv = 1 AND contains(product_name, 'API') AND unit_token IS NOT NULL
        AND payment_trx_recognized_date BETWEEN '2019-01-01' AND '2021-06-30'),
months AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2021-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
spans AS (SELECT a.month AS first_month, b.month AS last_month FROM months a JOIN months b ON a.month <= b.month),
sellers AS (
    SELECT product_name, first_month, last_month, unit_token,
        bool_or(month = first_month) AND bool_or(month = last_month) AS returning_seller
    FROM used JOIN spans ON month BETWEEN first_month AND last_month GROUP BY ALL)
SELECT product_name, first_month, last_month, count(*), count(*) FILTER (returning_seller) FROM sellers GROUP BY ALL
"""


def rows(df):
    return Counter(map(tuple, df.collect()))


def recomputed(spark, data: str):
    """The trend over the payments as the last change of each left them."""
    payments, changes = read_input(spark, data, "payments").distinct(), read_input(spark, data, "payment_changes").distinct()
    last = changes.join(changes.groupBy("payment_id").agg(F.max("change_id").alias("change_id")), ["payment_id", "change_id"])
    now = payments.join(last, "payment_id", "left_anti").unionByName(last.where("change_type <> 'REMOVED'").select(*payments.columns))
    return trend_from_inputs(now, read_input(spark, data, "seller_daily"), read_input(spark, data, "chargebacks"))


def test_shuffled_and_repeated_changes_give_the_recomputed_trend(spark, root, scratch_dir):
    source, data, out = os.path.join(root, "odd"), os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    for name in ("payments", "seller_daily", "chargebacks"):
        read_input(spark, source, name).coalesce(1).write.parquet(os.path.join(data, f"{name}.parquet"))
    changes = read_input(spark, source, "payment_changes").withColumn("part", F.pmod(F.xxhash64("change_id"), F.lit(3)))
    for parts in ((2,), (0, 2), (1,)):  # part 2 comes twice
        changes.where(F.col("part").isin(*parts)).drop("part").coalesce(1).write.mode("append").parquet(os.path.join(data, "payment_changes.parquet"))
        result = trend.changing_trend(spark, data, out, max_files_per_trigger=1)
    assert rows(result) == rows(recomputed(spark, source))


def test_only_touched_sellers_get_new_rows(spark, scratch_dir):
    """Made-up payments of four sellers that are removed, moved to another seller, returned, and added."""
    data, day = os.path.join(scratch_dir, "in"), dt.date(2020, 3, 1)
    pay = lambda i, seller, cents=100, product="API": (i, seller, dt.datetime(2020, 3, 1), day, "USD", 1, product, cents)
    gone = (None,) * 7
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")
    write("payments", [pay(1, "A"), pay(1, "A"), pay(2, "B"), pay(3, "C", None), pay(4, None)], PAYMENTS)
    write("seller_daily", [("A", day, 500, 1), ("D", day, 300, 1)], SELLER_DAILY)
    spark.createDataFrame([], CHARGEBACKS).write.parquet(f"{data}/chargebacks.parquet")
    at = dt.datetime(2020, 5, 1)

    def after(*changes):
        write("payment_changes", changes, PAYMENT_CHANGES)
        result = trend.changing_trend(spark, data, f"{scratch_dir}/out")
        return {r["unit_token"]: r["gpv_dllr_api"] and int(r["gpv_dllr_api"] * 100) for r in result.collect()}

    assert after((5, at, "REMOVED", 1, *gone)) == {"B": 100, "C": None, None: None}
    assert after((9, at, "CORRECTED", *pay(2, "D", 70))) == {"D": 70, "C": None, None: None}
    assert after((7, at, "REMOVED", 2, *gone)) == {"D": 70, "C": None, None: None}  # older than what holds
    assert after((10, at, "CORRECTED", *pay(1, "A", 40)), (11, at, "ADDED", *pay(50, "A", 2))) == {"A": 42, "D": 70, "C": None, None: None}
    assert after((12, at, "CORRECTED", *pay(4, None, 1, "Capital"))) == {"A": 42, "D": 70, "C": None}
    stored = spark.read.parquet(f"{scratch_dir}/out/sellers").where("loaded > 0").groupBy("loaded").agg(F.collect_set(F.coalesce("unit_token", F.lit("-"))).alias("s"))
    assert {r["loaded"]: set(r["s"]) for r in stored.collect()} == {1: {"A"}, 2: {"B", "D"}, 4: {"A"}, 5: {"-"}}


def test_day_summaries_answer_every_span(spark, root, scratch_dir):
    source, data = os.path.join(root, "odd"), os.path.join(scratch_dir, "in")
    payments = read_input(spark, source, "payments").withColumn("part", F.pmod(F.xxhash64("payment_id"), F.lit(2)))
    for part in (0, 1):
        payments.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{data}/payments.parquet")
        result = sketches.distinct_sellers(spark, data, f"{scratch_dir}/out")
    want = {r[:3]: r[3:] for r in duck_connection(source).execute(SPANS_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in result.collect()}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * want[k][0] for k in want for g, w in zip(got[k], want[k], strict=True))


def test_a_full_summary_stays_within_its_error(spark):
    """100,000 made-up sellers a month, half of whom return, are more than a summary keeps."""
    rows = spark.range(200_000).select(
        F.col("id").cast("string").alias("unit_token"), F.lit("USD").alias("currency_code"), F.lit(1).alias("is_gpv"), F.lit("API").alias("product_name"),
        F.explode(F.expr("filter(array(date'2020-01-05', date'2020-02-05'), (d, i) -> id between i * 50000 and i * 50000 + 99999)")).alias("payment_trx_recognized_date"))
    spans = {(r["first_month"].month, r["last_month"].month): r for r in sketches.sellers_of_spans(sketches.seller_sketches(rows), "2020-01-01", "2020-02-01").collect()}
    assert abs(spans[1, 2]["seller_cnt_est"] - 150_000) < 7_500 and abs(spans[1, 2]["returning_cnt_est"] - 50_000) < 7_500
