"""What was known at earlier times, rule order and filter audit, against SQL, every order and hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from sellerscope.plans import hindsight, rule_order
from sellerscope.sources.schemas import DECLARED
from sellerscope.sources.tables import read_input


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), DECLARED[name])


def day(text):
    return dt.datetime.fromisoformat(text)


def test_reserve_changes_with_what_is_known(spark):
    disputes = table(spark, "chargebacks", *[(i, i, "S", day("2020-01-01"), day("2020-01-05"), "R", 100 * i, None) for i in (1, 2, 2)])
    updates = table(
        spark, "dispute_updates",
        (1, 1, day("2020-01-05"), "OPENED", None), (2, 2, day("2020-01-05"), "OPENED", None),
        (3, 1, day("2020-03-01"), "LOST", 50),  # at the first instant of March: February still ends with it open
        (4, 1, day("2020-03-01"), "WON", 0),    # the later one of the same time holds
        (5, 9, day("2025-01-01"), "OPENED", None),  # of an unknown dispute
        (6, 2, day("2020-05-02"), "LOST", 200), (6, 2, day("2020-05-02"), "LOST", 200), (7, 2, day("2020-06-02"), "OPENED", None))
    found = hindsight.build_dispute_loss_reserve(disputes, updates).collect()
    got = {r["month"].month: (r["open_cnt"], r["open_dllr"], r["loss_share"], r["final_loss_dllr"], r["undecided_cnt"]) for r in found}
    both, second = (2, Decimal(3), None, Decimal(0), 1), (1, Decimal(2), 0.0, Decimal(0), 1)
    assert len(found) == len(got) and got == {1: both, 2: both, 3: second, 4: second, 6: second}
    assert hindsight.build_dispute_loss_reserve(disputes.limit(0), updates).count() == 0


def test_vintages_follow_changes(spark):
    pay = lambda i, seller, cents: (i, seller, day("2019-03-01"), dt.date(2019, 3, 1), "USD", 1, "API", cents)
    payments = table(spark, "payments", pay(1, "A", 100), pay(1, "A", 100), pay(2, "B", None))
    change = lambda i, at, kind, p: (i, day(at), kind, *p)
    removed = (1, *[None] * 7)
    changes = table(
        spark, "payment_changes", change(1, "2019-07-01", "REMOVED", removed),  # at 00:00 of a report date: known from the next one on
        change(2, "2020-02-01", "CORRECTED", pay(1, "A", 70)), change(3, "2020-08-01", "ADDED", pay(3, "C", 5)))
    dispute = (1, 1, "A", day("2019-03-01"), day("2019-05-01"), "R", 100, 100)
    updates = table(spark, "dispute_updates", (1, 1, day("2019-05-01"), "OPENED", None), (2, 1, day("2020-09-01"), "LOST", 30))
    found = hindsight.build_report_vintages(payments, changes, table(spark, "chargebacks", dispute, dispute), updates)
    rows = sorted(r[1:] for r in found.where("batch = '2019H1'").collect())
    assert [(r[1], *[int(100 * x) for x in r[2:]]) for r in rows] == [
        (2, 100, 100, 0), (1, 0, 0, 0), (2, 70, 100, 0), (3, 75, 100, 30), (3, 75, 100, 30), (3, 75, 100, 30), (3, 75, 100, 30)]
    assert found.count() == 25 and found.where("batch > '2019H1' and seller_cnt <> 0").count() == 0


def order_by_hand(inputs) -> list[tuple]:
    """The next rule from all disputes that no earlier one catches, over and over."""
    results, links, disputes = inputs
    flags = {r["rule_result_id"]: r for r in results if r["rule_outcome"] == "FLAG"}
    flagged = defaultdict(set)
    for link in links:
        flag = flags.get(link["rule_result_id"])
        if flag and flag["created_at_millis"] is not None:
            flagged[link["payment_id"]].add((dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=flag["created_at_millis"]), flag["rule_name"]))
    lost = {d["chargeback_id"]: d for d in disputes if (d["loss_cents"] or 0) > 0}
    caught = {rule: set() for rule in {f["rule_name"] for f in flags.values()}}
    for key, d in lost.items():
        for time, rule in flagged.get(d["payment_id"], ()) if d["payment_id"] is not None else ():
            if time < d["chargeback_created_at"]:
                caught[rule].add(key)
    worth = lambda keys: sum(lost[k]["loss_cents"] for k in keys)
    total, seen, order = worth(lost), set(), []
    while len(order) < len(caught):
        rule = min(caught.keys() - {o[0] for o in order}, key=lambda r: (-worth(caught[r] - seen), r))
        added = worth(caught[rule] - seen)
        seen |= caught[rule]
        order.append((rule, len(order) + 1, sum(f["rule_name"] == rule for f in flags.values()), worth(caught[rule]), added,
                      round(worth(seen) / total, 9) if total else None))
    return order


def ranked(df) -> list[tuple]:
    return [(r[0], r[1], r[2], int(100 * r[3]), int(100 * r[4]), None if r[5] is None else round(r[5], 9)) for r in df.orderBy("keep_rank").collect()]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_rules_in_order_of_what_they_add(spark, root, tables):
    inputs = [read_input(spark, os.path.join(root, tables), n) for n in ("rule_results", "flagged_payments", "chargebacks")]
    assert ranked(rule_order.build_rule_keep_order(*inputs)) == order_by_hand([df.collect() for df in inputs])


def test_rules_that_overlap_or_catch_nothing(spark):
    """B and C catch as much, D only what B has, A flags too late."""
    late = int(dt.timedelta(days=20_000) / dt.timedelta(milliseconds=1))
    results = table(spark, "rule_results", (1, "S", "B", "FLAG", 0), (2, "S", "C", "FLAG", 0), (3, None, "D", "FLAG", 0), (4, "S", "A", "FLAG", late),
                    (5, "S", "E", "PASS", 0), (6, "S", "A", "FLAG", None))
    links = table(spark, "flagged_payments", (1, 1), (1, 1), (2, 2), (3, 1), (4, 1), (5, 1), (6, 2))
    lost = lambda i, payment: (i, payment, "S", day("2020-01-01"), day("2020-01-02"), None, 900, 500)
    disputes = table(spark, "chargebacks", lost(1, 1), lost(1, 1), lost(2, 2), lost(3, None), lost(4, 8))
    assert ranked(rule_order.build_rule_keep_order(results, links, disputes)) == [
        ("B", 1, 1, 500, 500, 0.25), ("C", 2, 1, 500, 500, 0.5), ("A", 3, 2, 0, 0, 0.5), ("D", 4, 1, 500, 0, 0.5)]
    assert ranked(rule_order.build_rule_keep_order(results, links, disputes.limit(0))) == [
        ("A", 1, 2, 0, 0, None), ("B", 2, 1, 0, 0, None), ("C", 3, 1, 0, 0, None), ("D", 4, 1, 0, 0, None)]
