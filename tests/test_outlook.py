"""The weekly panel and the outlook reports on small rows worked out by hand
(all made up), and the panel and the drivers on the generated tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellerscope.plans import outlook, panel
from sellerscope.plans import quarter as Q
from sellerscope.sources import schemas
from sellerscope.sources.tables import read_input
from tests.test_worked_example import daily, frame, pay

D, TS = dt.date, dt.datetime


def dispute(i, tok, paid, opened, cents, loss=0):
    return {"chargeback_id": i, "user_token": tok, "payment_created_at": paid, "chargeback_created_at": opened,
            "chargeback_cents": cents, "loss_cents": loss}


@pytest.fixture()
def inputs(spark):
    return {
        "payments": frame(spark, schemas.PAYMENTS, [pay("A", D(2021, 1, 13), 100), pay("B", D(2021, 1, 27), 100, product="Other")]),
        "seller_daily": frame(spark, schemas.SELLER_DAILY, [daily("A", D(2021, 1, 3), 500), daily("A", D(2021, 1, 17), 70)]),
        "chargebacks": frame(spark, schemas.CHARGEBACKS, [dispute(1, "A", TS(2021, 1, 1), TS(2021, 1, 24, 23, 59), 900)] * 2),
        "exposure_snapshots": frame(spark, schemas.EXPOSURE_SNAPSHOTS, [
            {"user_token": "A", "cohort_date": D(2021, 1, 11), "non_delivery_exposure": Decimal(v)} for v in (3, 5)] + [
            {"user_token": "A", "cohort_date": D(2021, 1, 25), "non_delivery_exposure": None}]),
        "risk_reviews": frame(spark, schemas.RISK_REVIEWS, [
            {"review_id": i, "user_token": "A", "updated_at": TS(2021, 1, 18), "credit_risk_rating": r} for i, r in enumerate(("LOW", "HIGH", None))]),
        "rule_results": frame(spark, schemas.RULE_RESULTS, [
            {"rule_result_id": 1, "user_token": "A", "rule_outcome": "FLAG", "created_at_millis": 1610928000000},  # Monday 2021-01-18
            {"rule_result_id": 2, "user_token": "A", "rule_outcome": "FLAG", "created_at_millis": None}]),
    }


def test_week_panel(inputs):
    found = panel.build_seller_week_panel(inputs).orderBy("week_start").collect()
    cents = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert [tuple(r) for r in found] == [
        ("A", D(2021, 1, 11), cents("5.70"), 0, cents(0), 0, cents(5), None),
        ("A", D(2021, 1, 18), cents("5.70"), 1, cents(9), 1, cents(5), 4),
        ("A", D(2021, 1, 25), cents("5.70"), 1, cents(9), 1, None, 4),
    ]


def test_later_facts_change_no_earlier_week(spark, root):
    data, cut = os.path.join(root, "odd"), D(2020, 6, 29)  # a Monday
    every = {n: read_input(spark, data, n) for n in schemas.INPUTS}
    times = {"payments": "payment_trx_recognized_date", "seller_daily": "payment_trx_recognized_date", "chargebacks": "chargeback_created_at",
             "exposure_snapshots": "cohort_date", "risk_reviews": "updated_at", "rule_results": "timestamp_millis(created_at_millis)"}
    early = {n: df.where(F.expr(f"date({times[n]}) < date'{cut}'")) for n, df in every.items()}
    want = sorted(map(tuple, panel.build_seller_week_panel(early).collect()), key=str)
    found = panel.build_seller_week_panel(every).where(F.col("week_start") < F.lit(cut))
    last = max(r[1] for r in want)
    assert want and sorted(map(tuple, found.where(F.col("week_start") <= F.lit(last)).collect()), key=str) == want


def test_projection_multiplies_by_the_growth_ahead(spark):
    cb = frame(spark, schemas.CHARGEBACKS, [
        dispute(1, "A", TS(2021, 3, 5), TS(2021, 3, 9), 10000), dispute(2, "A", TS(2021, 3, 5), TS(2021, 4, 9), 10000),
        dispute(3, "A", TS(2021, 3, 5), TS(2021, 5, 9), 20000), dispute(4, "A", TS(2021, 5, 5), TS(2021, 5, 9), 5000),
        dispute(5, "A", TS(2021, 5, 5), TS(2021, 6, 9), 700), dispute(5, "A", TS(2021, 5, 5), TS(2021, 6, 9), 700)])
    volume = frame(spark, schemas.SELLER_DAILY, [daily("A", D(2021, 5, 1), 1000000)])
    found = {r["payment_month"].month: r for r in outlook.build_chargeback_projection(cb, volume, D(2021, 5, 1)).collect()}
    # Growth is 2 from age 0 to 1 and 2 from 1 to 2, both from March.
    assert {m: r["expected_cb_dllr"] for m, r in found.items()} == {3: 400.0, 4: 0.0, 5: 200.0}
    assert found[5]["cb_dllr"] == 50 and found[5]["actual_cb_dllr"] == 57 and found[5]["expected_cb_rate"] == 200.0
    assert found[4]["gpv_dllr"] is None and found[4]["expected_cb_rate"] is None


def test_unreviewed_exposure(spark):
    snapshots = frame(spark, schemas.EXPOSURE_SNAPSHOTS, [
        {"user_token": t, "cohort_date": d, "non_delivery_exposure": None if v is None else Decimal(v)} for t, d, v in [
            ("never", D(2021, 6, 28), 5), ("never", D(2021, 6, 28), 7), ("old", D(2021, 6, 28), 9), ("new", D(2021, 6, 28), 9),
            ("zero", D(2021, 6, 28), 0), ("null", D(2021, 6, 28), None), ("gone", D(2021, 6, 21), 99), ("late", D(2021, 7, 5), 99)]])
    reviews = frame(spark, schemas.RISK_REVIEWS, [
        {"review_id": i, "user_token": t, "updated_at": u, "credit_risk_rating": r} for i, (t, u, r) in enumerate([
            ("old", TS(2020, 6, 29, 23), "LOW"), ("old", TS(2021, 7, 1), "HIGH"), ("new", TS(2020, 6, 30), "LOW"), ("never", None, "LOW")])])
    found = [tuple(r) for r in outlook.build_unreviewed_exposure(snapshots, reviews).collect()]
    assert found == [("old", Decimal("9.00"), D(2020, 6, 29), 2), ("never", Decimal("7.00"), None, None)]


def test_excessive_dispute_months(spark):
    cb = [dispute(100 * m + i, "A", TS(2021, 1, 1), TS(2021, m, 2), 100) for m, n in ((1, 3), (2, 4), (3, 2), (4, 3), (5, 3)) for i in range(n)]
    payments = [pay("A", D(2021, 1, 9), 1, pid=i) for i in range(300)] * 2 + [pay("A", D(2021, 4, 9), 1, pid=1000 + i) for i in range(301)]
    found = outlook.build_excessive_dispute_months(frame(spark, schemas.PAYMENTS, payments), frame(spark, schemas.CHARGEBACKS, cb + cb))
    assert [(r["month"].month, r["cb_cnt"], r["payment_cnt"], r["cb_share"], r["months_in_row"]) for r in found.orderBy("month").collect()] == [
        (1, 3, 300, 0.01, 1), (2, 4, 0, None, 2), (5, 3, 0, None, 1)]


def test_many_payments_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(outlook, "PAYMENTS_PER_TASK", 10)
    cb = [dispute(i, "A", TS(2021, 1, 1), TS(2021, 1, 2), 100) for i in range(3)]
    payments = [pay("A", D(2021, 1, 9), 1, pid=i) for i in range(150)] * 2
    found = outlook.build_excessive_dispute_months(frame(spark, schemas.PAYMENTS, payments), frame(spark, schemas.CHARGEBACKS, cb))
    assert [(r["cb_cnt"], r["payment_cnt"]) for r in found.collect()] == [(3, 150)]
    assert re.search(r"hashpartitioning\(payment_id#\d+L?, 31\)", found._jdf.queryExecution().toString())


def test_rate_change_effects_add_up(spark, root):
    trend = Q.qtr_trend(spark, os.path.join(root, "sf0.01"))
    rows = outlook.build_rate_change_drivers(trend).collect()
    for measure in ("cb", "loss"):
        rate = {}
        for q in ("2019Q1", "2021Q1"):
            r = trend.where(f"batch = '{q}' and gpv_dllr is not null").agg(F.sum(f"{measure}_dllr"), F.sum("gpv_dllr")).first()
            rate[q] = float(r[0] or 0) / float(r[1]) * 10000
        effects = sum(r["mix_effect"] + r["rate_effect"] for r in rows if r["measure"] == measure)
        assert effects == pytest.approx(rate["2021Q1"] - rate["2019Q1"], abs=1e-4)


def test_first_loss_survival(spark):
    payments = frame(spark, schemas.PAYMENTS, [pay(t, D(2021, 1, 1), 1) for t in "ABC"] + [pay("late", D(2021, 6, 1), 1)])
    cb = frame(spark, schemas.CHARGEBACKS, [
        dispute(1, "A", TS(2021, 1, 1), TS(2021, 1, 31), 5, 5), dispute(2, "B", TS(2020, 1, 1), TS(2020, 12, 31), 5, 5),
        dispute(3, "C", TS(2021, 1, 1), TS(2021, 3, 2, 8), 5, 0)])
    found = [tuple(r) for r in outlook.build_first_loss_survival(payments, cb).orderBy("period").collect()]
    assert [r[:4] for r in found] == [("2021H1", 0, 3, 0), ("2021H1", 1, 3, 1), ("2021H1", 2, 2, 0)]
    assert [r[4] for r in found] == pytest.approx([1, 2 / 3, 2 / 3])
