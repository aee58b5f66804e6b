"""Declared schemas of the six raw inputs and of their histories.

Inputs are read with these types; a file that lacks a column or stores it
with another type is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENTS = _struct(
    ("payment_id", _L),
    ("unit_token", _S),
    ("payment_created_at", _TS),
    ("payment_trx_recognized_date", _D),
    ("currency_code", _S),
    ("is_gpv", _I),
    ("product_name", _S),
    ("amount_base_unit_usd", _L),
)

SELLER_DAILY = _struct(
    ("user_token", _S),
    ("payment_trx_recognized_date", _D),
    ("gpv_payment_amount_base_unit_usd", _L),
    ("gpv_payment_cnt", _L),
)

CHARGEBACKS = _struct(
    ("chargeback_id", _L),
    ("payment_id", _L),
    ("user_token", _S),
    ("payment_created_at", _TS),
    ("chargeback_created_at", _TS),
    ("reason_code", _S),
    ("chargeback_cents", _L),
    ("loss_cents", _L),
)

EXPOSURE_SNAPSHOTS = _struct(
    ("user_token", _S),
    ("cohort_date", _D),
    ("non_delivery_exposure", T.DecimalType(20, 2)),
)

RISK_REVIEWS = _struct(
    ("review_id", _L),
    ("user_token", _S),
    ("created_at", _TS),
    ("updated_at", _TS),
    ("credit_risk_rating", _S),
    ("case_status", _S),
)

RULE_RESULTS = _struct(
    ("rule_result_id", _L),
    ("user_token", _S),
    ("rule_name", _S),
    ("rule_outcome", _S),
    ("created_at_millis", _L),
)

PAYMENT_CHANGES = _struct(
    ("change_id", _L),
    ("changed_at", _TS),
    ("change_type", _S),
    *[(f.name, f.dataType) for f in PAYMENTS],
)

RATING_DECISIONS = _struct(
    ("decision_id", _L),
    ("review_id", _L),
    ("user_token", _S),
    ("decided_at", _TS),
    ("credit_risk_rating", _S),
    ("trigger_name", _S),
)

DISPUTE_UPDATES = _struct(
    ("dispute_update_id", _L),
    ("chargeback_id", _L),
    ("updated_at", _TS),
    ("dispute_state", _S),
    ("known_loss_cents", _L),
)

FLAGGED_PAYMENTS = _struct(
    ("rule_result_id", _L),
    ("payment_id", _L),
)

INPUTS: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "seller_daily": SELLER_DAILY,
    "chargebacks": CHARGEBACKS,
    "exposure_snapshots": EXPOSURE_SNAPSHOTS,
    "risk_reviews": RISK_REVIEWS,
    "rule_results": RULE_RESULTS,
}

#: What changed in the inputs after they were loaded, and what links them.
HISTORIES: dict[str, T.StructType] = {
    "payment_changes": PAYMENT_CHANGES,
    "rating_decisions": RATING_DECISIONS,
    "dispute_updates": DISPUTE_UPDATES,
    "flagged_payments": FLAGGED_PAYMENTS,
}

#: Every table that can be read by name.
DECLARED = INPUTS | HISTORIES
