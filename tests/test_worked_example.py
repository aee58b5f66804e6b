"""Hand-worked cases: a three-seller example through both analyses, and the
edge rules one by one. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sellerscope.functions.expressions import annualized_band, share_above
from sellerscope.plans import halfyear as H
from sellerscope.plans import quarter as Q
from sellerscope.sources import schemas

D = dt.date
TS = dt.datetime


def frame(spark, schema, rows):
    """A DataFrame of an input: each row a dict; absent columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def pay(tok, day, cents, product="Payments API", currency="USD", gpv=1, pid=None):
    return {"payment_id": pid, "unit_token": tok, "payment_created_at": TS.combine(day, dt.time()),
            "payment_trx_recognized_date": day, "currency_code": currency, "is_gpv": gpv,
            "product_name": product, "amount_base_unit_usd": cents}


def daily(tok, day, cents):
    return {"user_token": tok, "payment_trx_recognized_date": day, "gpv_payment_amount_base_unit_usd": cents}


def cb(tok, ts, cents, loss):
    return {"user_token": tok, "payment_created_at": ts, "chargeback_cents": cents, "loss_cents": loss}


@pytest.fixture()
def example(spark):
    return {
        "payments": frame(spark, schemas.PAYMENTS, [
            pay("A", D(2021, 2, 1), 3000000), pay("B", D(2021, 3, 31), 500000),
            pay("C", D(2021, 2, 1), 900000, product="Register")]),
        "seller_daily": frame(spark, schemas.SELLER_DAILY, [
            daily("A", D(2021, 2, 1), 5000000), daily("B", D(2021, 3, 31), 1000000),
            daily("C", D(2021, 2, 1), 900000)]),
        "chargebacks": frame(spark, schemas.CHARGEBACKS, [cb("A", TS(2021, 2, 1, 12), 50000, 10000)]),
        "exposure_snapshots": frame(spark, schemas.EXPOSURE_SNAPSHOTS, [
            {"user_token": "A", "cohort_date": D(2021, 3, 29), "non_delivery_exposure": Decimal("700.00")},
            {"user_token": "B", "cohort_date": D(2021, 3, 29), "non_delivery_exposure": Decimal("40.00")}]),
        "risk_reviews": frame(spark, schemas.RISK_REVIEWS, [
            {"review_id": 1, "user_token": "A", "updated_at": TS(2020, 1, 1), "credit_risk_rating": "LOW"},
            {"review_id": 2, "user_token": "A", "updated_at": TS(2022, 1, 1), "credit_risk_rating": "HIGH"}]),
        "rule_results": frame(spark, schemas.RULE_RESULTS, [
            {"rule_result_id": i, "user_token": t, "created_at_millis": ms}
            for i, (t, ms) in enumerate([("A", 1609718400000), ("A", 1609804800000), ("A", 1610928000000),
                                         ("B", 1617192000000)])]),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def _dec(x):
    return None if x is None else Decimal(x)


def _hy_trend(e):
    return H.trend_from_inputs(e["payments"], e["seller_daily"], e["chargebacks"])


def _rated(e):
    qc = Q.build_qtr_cohort(e["payments"])
    trend = Q.build_qtr_trend(qc, Q.build_qtr_total_gpv(e["seller_daily"], qc), Q.build_qtr_cb_loss(e["chargebacks"], qc))
    return Q.build_qtr_rated_sellers(Q.build_qtr_exposure_union(trend, e["exposure_snapshots"]), e["risk_reviews"])


def test_half_year_trend(example):
    got = sorted(rows(_hy_trend(example)), key=lambda r: r[1])
    assert got == [
        ("2021H1", "A", _dec(50000), "1.100k - 250k", _dec(30000), _dec(500), _dec(100), _dec(50000), _dec(500),
         _dec(100), 1),
        ("2021H1", "B", _dec(10000), "0.<100k", _dec(5000), None, None, _dec(0), None, None, 0),
    ]


def test_half_year_reports(example):
    trend = _hy_trend(example)
    assert rows(H.build_hy_api_share_report(trend)) == [
        ("2021H1", 0, 1, _dec(10000), None, None, _dec(0), None, None),
        ("2021H1", 1, 1, _dec(50000), _dec(500), _dec(100), _dec(50000), _dec(500), _dec(100)),
    ]
    assert rows(H.build_hy_band_report(trend)) == [
        ("2021H1", "0.<100k", _dec(10000), None, None, 1),
        ("2021H1", "1.100k - 250k", _dec(50000), _dec(500), _dec(100), 1),
    ]


def test_quarter_reports(example):
    rated = _rated(example)
    assert rows(Q.build_qtr_risk_rate_report(rated)) == [
        ("2021Q1", "0.<100k", _dec(10000), None, None, _dec(40), 1, None, None),
        ("2021Q1", "1.100k - 250k", _dec(50000), _dec(500), _dec(100), _dec(700), 1, 100.0, 20.0),
    ]
    assert rows(Q.build_qtr_rule_volume_report(rated, example["rule_results"])) == [(4, 52.0)]
    assert rows(Q.build_qtr_rating_report(rated)) == [
        (4, "1.100k - 250k", 1, _dec(50000), _dec(500), _dec(100), _dec(700)),
        (None, "0.<100k", 1, _dec(10000), None, None, _dec(40)),
    ]


def test_product_text_is_case_sensitive_substring(spark):
    p = frame(spark, schemas.PAYMENTS, [pay(t, D(2020, 5, 1), 100, product=n) for t, n in
                                        [("P1", "Payments API"), ("P2", "CAPITAL"), ("P3", "Capital"),
                                         ("P4", "api"), ("P5", None), ("P6", " Payments API"),
                                         ("P7", "PΑYMENTS ΑPI")]])  # Greek capital alpha look-alike
    assert sorted(r[0] for r in rows(H.build_hy_cohort(p))) == ["P1", "P2", "P6"]


def test_quarter_cohort_keeps_unlabelled_dates(spark):
    p = frame(spark, schemas.PAYMENTS, [pay("X", D(2020, 5, 1), 100)])
    assert rows(H.build_hy_cohort(p)) == [("X", "2020H1")]
    qc = Q.build_qtr_cohort(p)
    assert rows(qc) == [("X", None)]
    sd = frame(spark, schemas.SELLER_DAILY, [daily("X", D(2019, 2, 1), 100)])
    assert rows(Q.build_qtr_total_gpv(sd, qc)) == [("X", _dec("1.00"), _dec(0))]
    assert rows(Q.build_qtr_trend(qc, Q.build_qtr_total_gpv(sd, qc), Q.build_qtr_cb_loss(
        frame(spark, schemas.CHARGEBACKS, []), qc))) == []


def test_first_quarter_ends_differ(spark):
    p = frame(spark, schemas.PAYMENTS, [pay("X", D(2021, 1, 5), 100)])
    sd = frame(spark, schemas.SELLER_DAILY, [daily("X", D(2021, 3, 31), 199)])
    hy = rows(H.build_hy_total_gpv(sd, H.build_hy_cohort(p)))[0]
    assert hy[5] == _dec("1.99") and hy[6] == _dec(0)
    qt = rows(Q.build_qtr_total_gpv(sd, Q.build_qtr_cohort(p)))[0]
    assert qt[2] == _dec("1.99")


def test_timestamp_periods_end_at_midnight_of_last_day(spark):
    p = frame(spark, schemas.PAYMENTS, [pay("X", D(2019, 3, 1), 100)])
    c = frame(spark, schemas.CHARGEBACKS, [cb("X", TS(2019, 6, 30, 0, 0, 0), 100, 0),
                                           cb("X", TS(2019, 6, 30, 0, 0, 1), 10000, 0)])
    r = rows(H.build_hy_cb_loss(c, H.build_hy_cohort(p)))[0]
    assert r[1] == _dec("1.00") and r[2] == _dec(0)


def test_null_and_zero_differ(spark):
    p = frame(spark, schemas.PAYMENTS, [pay(t, D(2020, 2, 1), 100) for t in ("X", "Y", "Z")])
    c = frame(spark, schemas.CHARGEBACKS, [cb("Y", TS(2017, 5, 1), 100, 0), cb("Z", TS(2020, 2, 1), None, None)])
    e = {"payments": p, "seller_daily": frame(spark, schemas.SELLER_DAILY, []), "chargebacks": c}
    got = {r[1]: r[5] for r in rows(_hy_trend(e))}
    assert got == {"X": None, "Y": _dec(0), "Z": None}


@pytest.mark.parametrize("per_year,values,prefixes", [
    (2, ["-1", "49999.99", "50000", "125000", "500000", "1000000", None], ["0", "0", "1", "2", "3", "4", None]),
    (4, ["24999.99", "25000", "62500", "250000", "500000"], ["0", "1", "2", "3", "4"]),
])
def test_bands_include_lower_edge(spark, per_year, values, prefixes):
    df = spark.createDataFrame([(_dec(v),) for v in values], "v decimal(38,2)")
    got = [r[0] for r in df.select(annualized_band("v", per_year)).collect()]
    assert [None if g is None else g[0] for g in got] == prefixes


def test_api_flag_is_strict_and_never_null(spark):
    pairs = [("50", "100"), ("51", "100"), ("10", None), ("10", "0"), ("-60", "-100"), ("500000.01", "1000000")]
    df = spark.createDataFrame([(_dec(a), _dec(b)) for a, b in pairs], "a decimal(38,2), b decimal(38,2)")
    assert [r[0] for r in df.select(share_above("a", "b")).collect()] == [0, 1, 0, 0, 1, 1]


def _quarter_case(spark, payments, snapshots, reviews):
    e = {"payments": frame(spark, schemas.PAYMENTS, payments),
         "seller_daily": frame(spark, schemas.SELLER_DAILY, [daily(p["unit_token"], p["payment_trx_recognized_date"],
                                                                   1000) for p in payments]),
         "chargebacks": frame(spark, schemas.CHARGEBACKS, []),
         "exposure_snapshots": frame(spark, schemas.EXPOSURE_SNAPSHOTS, snapshots),
         "risk_reviews": frame(spark, schemas.RISK_REVIEWS, reviews)}
    return e


def snap(tok, day, value):
    return {"user_token": tok, "cohort_date": day, "non_delivery_exposure": _dec(value)}


def test_exact_snapshot_date_and_repeats(spark):
    e = _quarter_case(spark, [pay("A", D(2021, 2, 1), 100), pay("B", D(2021, 2, 1), 100)],
                      [snap("A", D(2021, 3, 29), "10"), snap("A", D(2021, 3, 29), "10"),
                       snap("A", D(2021, 3, 29), "20"), snap("B", D(2021, 4, 5), "5")], [])
    qc = Q.build_qtr_cohort(e["payments"])
    trend = Q.build_qtr_trend(qc, Q.build_qtr_total_gpv(e["seller_daily"], qc),
                              Q.build_qtr_cb_loss(e["chargebacks"], qc))
    assert trend.count() == 2
    x21 = Q.build_qtr_exposure(trend, e["exposure_snapshots"], ["2021Q1"])
    assert x21.count() == 3
    union = Q.build_qtr_exposure_union(trend, e["exposure_snapshots"])
    assert union.count() == 2
    report = rows(Q.build_qtr_risk_rate_report(Q.build_qtr_rated_sellers(union, e["risk_reviews"])))
    assert report[0][2] == _dec("20.00") and report[0][5] == _dec("30.00") and report[0][6] == 1


def test_latest_rating_ties_and_missing(spark):
    reviews = [
        {"review_id": 1, "user_token": "T", "updated_at": TS(2021, 5, 1), "credit_risk_rating": "HIGH"},
        {"review_id": 2, "user_token": "T", "updated_at": TS(2021, 5, 1), "credit_risk_rating": "HIGH"},
        {"review_id": 3, "user_token": "N", "updated_at": None, "credit_risk_rating": "HIGH"},
        {"review_id": 4, "user_token": "U", "updated_at": TS(2021, 5, 1), "credit_risk_rating": "UNRATED"},
        {"review_id": 5, "user_token": "U", "updated_at": TS(2020, 5, 1), "credit_risk_rating": "LOW"},
    ]
    toks = ["T", "N", "U", "M"]
    e = _quarter_case(spark, [pay(t, D(2021, 2, 1), 100) for t in toks],
                      [snap(t, D(2021, 3, 29), "1") for t in toks], reviews)
    rated = _rated(e)
    got = sorted((r[0], r[1]) for r in rows(rated))
    assert got == [("M", None), ("N", None), ("T", 4), ("T", 4), ("U", None)]
    counts = {r[0]: r[2] for r in rows(Q.build_qtr_rating_report(rated))}
    assert counts[4] == 2
    distinct = {(r[0], r[1]): r[6] for r in rows(Q.build_qtr_risk_rate_report(rated))}
    assert distinct[("2021Q1", "0.<100k")] == 4


def test_weekly_average_skips_empty_weeks(spark):
    toks = ["S1", "S2", "S3"]
    e = _quarter_case(spark, [pay(t, D(2021, 2, 1), 100) for t in toks],
                      [snap(t, D(2021, 3, 29), "1") for t in toks],
                      [{"review_id": i, "user_token": t, "updated_at": TS(2021, 5, 1), "credit_risk_rating": "LOW"}
                       for i, t in enumerate(toks)])
    monday = 1609718400000  # 2021-01-04 00:00 UTC
    week = 7 * 86400000
    rr = frame(spark, schemas.RULE_RESULTS, [
        {"rule_result_id": i, "user_token": t, "created_at_millis": ms}
        for i, (t, ms) in enumerate([("S1", monday), ("S2", monday + 1000), ("S3", monday + 2000),
                                     ("S1", monday + 1), ("S1", monday + 3 * week)])])
    assert rows(Q.build_qtr_rule_volume_report(_rated(e), rr)) == [(2, 104.0)]


def test_null_token_stays_in_cohort(spark):
    p = frame(spark, schemas.PAYMENTS, [pay(None, D(2020, 2, 1), 100), pay("X", D(2020, 2, 1), 100)])
    e = {"payments": p, "seller_daily": frame(spark, schemas.SELLER_DAILY, [daily("X", D(2020, 2, 1), 100)]),
         "chargebacks": frame(spark, schemas.CHARGEBACKS, [])}
    trend = _hy_trend(e)
    null_row = [r for r in rows(trend) if r[1] is None]
    assert null_row == [("2020H1", None, None, None, None, None, None, None, None, None, 0)]
    report = rows(H.build_hy_band_report(trend))
    assert sorted((r[1] is None, r[5]) for r in report) == [(False, 1), (True, 0)]


def test_rated_2021_sellers_keeps_their_2019_rows(spark):
    e = _quarter_case(spark, [pay("X", D(2019, 2, 1), 100), pay("X", D(2021, 2, 1), 100),
                              pay("Y", D(2019, 2, 1), 100)],
                      [snap(t, d, "1") for t in ("X", "Y") for d in (D(2019, 3, 25), D(2021, 3, 29))], [])
    qc = Q.build_qtr_cohort(e["payments"])
    trend = Q.build_qtr_trend(qc, Q.build_qtr_total_gpv(e["seller_daily"], qc),
                              Q.build_qtr_cb_loss(e["chargebacks"], qc))
    union = Q.build_qtr_exposure_union(trend, e["exposure_snapshots"])
    got = sorted((r[0], r[2]) for r in rows(Q.build_qtr_rated_2021_sellers(union, e["risk_reviews"])))
    assert got == [("X", "2019Q1"), ("X", "2021Q1")]


def test_repartitioning_changes_nothing(spark, example):
    base = sorted(rows(_hy_trend(example)), key=str)
    shuffled = {k: v.repartition(7) for k, v in example.items()}
    assert sorted(rows(_hy_trend(shuffled)), key=str) == base
