"""The further cuts of :mod:`sellerscope.plans.analytics` and
:mod:`sellerscope.plans.quality` stated as plain SQL (DuckDB dialect) over
the raw input tables, used by the tests as independent statements.

Several are written the brute-force way on purpose: the follow-up of rule
flags by losses pairs every flag with every loss of the seller, and the
latest review comes from a correlated maximum.
"""

_HALF = ("CAST(year({d}) AS VARCHAR) || CASE WHEN month({d}) <= 6 THEN 'H1' ELSE 'H2' END")
_QTR = "CAST(year({d}) AS VARCHAR) || 'Q' || CAST(quarter({d}) AS VARCHAR)"


def _dollars(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"


_CB_DISTINCT = "cbd AS (SELECT DISTINCT * FROM chargebacks)"
_CB_HALF = f"""{_CB_DISTINCT},
cbh AS (
  SELECT *, {_HALF.format(d='CAST(payment_created_at AS DATE)')} AS batch FROM cbd
  WHERE CAST(payment_created_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2021-06-30'
)"""

#: Payments that make a seller an API seller.
QUALIFYING_PAYMENTS_CTE = """qp AS (
  FROM payments SELECT *
  WHERE contains(product_name, 'API') AND is_gpv = 1 AND currency_code = 'USD'
    AND payment_trx_recognized_date >= DATE '2019-01-01' AND payment_trx_recognized_date < DATE '2021-07-01'
)"""

API_HALF_YEARS_SQL = f"""WITH {QUALIFYING_PAYMENTS_CTE}
SELECT DISTINCT unit_token, {_HALF.format(d='payment_trx_recognized_date')} AS batch FROM qp"""

QUALIFYING_PAYMENTS_SQL = f"""WITH {QUALIFYING_PAYMENTS_CTE}
SELECT payment_id, unit_token, payment_trx_recognized_date, product_name,
  CAST(amount_base_unit_usd * 0.01 AS DECIMAL(22,2)) AS amount_dllr
FROM qp"""

API_PRODUCT_MIX_SQL = f"""WITH {QUALIFYING_PAYMENTS_CTE}
SELECT {_HALF.format(d='payment_trx_recognized_date')} AS batch, product_name,
  count(*) AS payment_rows, count(DISTINCT unit_token) AS seller_cnt,
  {_dollars('sum(amount_base_unit_usd)')} AS gpv_dllr
FROM qp GROUP BY 1, 2"""

FIRST_API_MONTH_COUNTS_SQL = f"""WITH {QUALIFYING_PAYMENTS_CTE},
firsts AS (
  SELECT unit_token, CAST(date_trunc('month', min(payment_trx_recognized_date)) AS DATE) AS month
  FROM qp WHERE unit_token IS NOT NULL GROUP BY 1
)
SELECT f.month, count(DISTINCT f.unit_token) AS new_seller_cnt,
  {_dollars('sum(q.amount_base_unit_usd)')} AS first_month_api_dllr
FROM firsts f JOIN qp q ON q.unit_token = f.unit_token
  AND CAST(date_trunc('month', q.payment_trx_recognized_date) AS DATE) = f.month
GROUP BY 1"""

PAYMENT_HEAVY_HITTERS_SQL = """SELECT unit_token, count(*) / (SELECT count(*) FROM payments) AS est_share
FROM payments GROUP BY unit_token
HAVING count(*) / (SELECT count(*) FROM payments) >= 0.01"""

RECOGNITION_LAG_PROFILE_SQL = """SELECT CAST(date_diff('day', CAST(payment_created_at AS DATE), payment_trx_recognized_date)
    AS INTEGER) AS lag_days,
  count(*) AS payment_cnt, sum(amount_base_unit_usd) AS amount_cents
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1"""

LOSS_BY_REASON_SQL = f"""WITH {_CB_HALF}
SELECT batch, reason_code, count(*) AS cb_cnt,
  {_dollars('sum(chargeback_cents)')} AS cb_dllr, {_dollars('sum(loss_cents)')} AS loss_dllr,
  count(*) FILTER (WHERE loss_cents = 0) AS won_cnt,
  count(*) FILTER (WHERE loss_cents IS NULL) AS unknown_cnt
FROM cbh GROUP BY 1, 2"""

CHARGEBACK_MATURITY_SQL = f"""WITH {_CB_DISTINCT}
SELECT CAST(date_trunc('month', payment_created_at) AS DATE) AS payment_month, count(*) AS cb_cnt,
  """ + ",\n  ".join(
    _dollars(f"sum(CASE WHEN chargeback_created_at <= payment_created_at + INTERVAL {h} DAY "
             f"THEN chargeback_cents ELSE 0 END)") + f" AS cb_dllr_{h}d" for h in (30, 60, 90, 180)
) + f""",
  {_dollars('sum(chargeback_cents)')} AS cb_dllr_all
FROM cbd GROUP BY 1"""

TOP_CHARGEBACK_SELLERS_SQL = f"""WITH {_CB_HALF},
per AS (
  SELECT batch, user_token, {_dollars('sum(chargeback_cents)')} AS cb_dllr,
    {_dollars('sum(loss_cents)')} AS loss_dllr
  FROM cbh GROUP BY 1, 2
)
SELECT a.batch, a.user_token, a.cb_dllr, a.loss_dllr,
  CAST(1 + (SELECT count(*) FROM per b WHERE b.batch = a.batch AND b.cb_dllr > a.cb_dllr) AS INTEGER) AS cb_rank
FROM per a
WHERE (SELECT count(*) FROM per b WHERE b.batch = a.batch AND b.cb_dllr > a.cb_dllr) < 100"""

CHARGEBACK_RATE_BY_PRODUCT_SQL = f"""WITH {_CB_DISTINCT},
p AS (
  SELECT DISTINCT payment_id, product_name, {_HALF.format(d='payment_trx_recognized_date')} AS batch,
    amount_base_unit_usd
  FROM payments
  WHERE currency_code = 'USD' AND is_gpv = 1 AND product_name IS NOT NULL
    AND payment_trx_recognized_date BETWEEN DATE '2019-01-01' AND DATE '2021-06-30'
),
g AS (SELECT product_name, batch, sum(amount_base_unit_usd) AS gpv FROM p GROUP BY 1, 2),
c AS (
  SELECT p.product_name, p.batch, count(*) AS cb_cnt, sum(c.chargeback_cents) AS cb, sum(c.loss_cents) AS loss
  FROM cbd c JOIN p ON c.payment_id = p.payment_id GROUP BY 1, 2
)
SELECT g.product_name, g.batch, {_dollars('g.gpv')} AS gpv_dllr, coalesce(c.cb_cnt, 0) AS cb_cnt,
  {_dollars('coalesce(c.cb, 0)')} AS cb_dllr, {_dollars('coalesce(c.loss, 0)')} AS loss_dllr,
  CASE WHEN g.gpv > 0 THEN CAST({_dollars('coalesce(c.cb, 0)')} AS DOUBLE)
    / CAST({_dollars('g.gpv')} AS DOUBLE) * 10000 END AS cb_rate_bps
FROM g LEFT JOIN c ON g.product_name = c.product_name AND g.batch = c.batch"""

COHORT_RETENTION_SQL = f"""WITH hc AS ({API_HALF_YEARS_SQL}),
c AS (SELECT * FROM hc WHERE unit_token IS NOT NULL),
f AS (SELECT unit_token, min(batch) AS first_batch FROM c GROUP BY 1),
sizes AS (SELECT first_batch, count(*) AS cohort_size FROM f GROUP BY 1),
labels AS (SELECT * FROM (VALUES ('2019H1'), ('2019H2'), ('2020H1'), ('2020H2'), ('2021H1')) t(batch)),
act AS (SELECT f.first_batch, c.batch, count(*) AS n FROM c JOIN f USING (unit_token) GROUP BY 1, 2)
SELECT s.first_batch, l.batch, s.cohort_size, coalesce(a.n, 0) AS seller_cnt,
  coalesce(a.n, 0) / s.cohort_size AS retention
FROM sizes s JOIN labels l ON l.batch >= s.first_batch
LEFT JOIN act a ON a.first_batch = s.first_batch AND a.batch = l.batch"""

SELLER_MONTHLY_VOLUME_SQL = f"""WITH {QUALIFYING_PAYMENTS_CTE},
sellers AS (SELECT DISTINCT unit_token FROM qp WHERE unit_token IS NOT NULL),
api AS (
  SELECT unit_token AS user_token, CAST(date_trunc('month', payment_trx_recognized_date) AS DATE) AS month,
    sum(amount_base_unit_usd) AS api
  FROM qp WHERE unit_token IS NOT NULL GROUP BY 1, 2
),
daily AS (
  SELECT user_token, CAST(date_trunc('month', payment_trx_recognized_date) AS DATE) AS month,
    sum(gpv_payment_amount_base_unit_usd) AS total, count(*) AS n
  FROM seller_daily
  WHERE payment_trx_recognized_date BETWEEN DATE '2019-01-01' AND DATE '2021-06-30'
    AND user_token IN (SELECT unit_token FROM sellers)
  GROUP BY 1, 2
)
SELECT coalesce(d.user_token, a.user_token) AS user_token, coalesce(d.month, a.month) AS month,
  {_dollars('d.total')} AS total_gpv_dllr, {_dollars('a.api')} AS api_gpv_dllr,
  CAST({_dollars('a.api')} AS DOUBLE) / NULLIF(CAST({_dollars('d.total')} AS DOUBLE), 0) AS api_share
FROM daily d FULL OUTER JOIN api a ON d.user_token = a.user_token AND d.month = a.month"""

_QUARTERS = [(y, q) for y in (2019, 2020, 2021) for q in (1, 2, 3, 4) if (y, q) <= (2021, 2)]


def _q_bounds(y: int, q: int) -> tuple[str, str]:
    start = f"{y}-{3 * q - 2:02d}-01"
    end = {1: f"{y}-03-31", 2: f"{y}-06-30", 3: f"{y}-09-30", 4: f"{y}-12-31"}[q]
    return start, end


QUARTERLY_TREND_ALL_QUARTERS_SQL = f"""WITH {QUALIFYING_PAYMENTS_CTE},
c AS (SELECT DISTINCT unit_token, {_QTR.format(d='payment_trx_recognized_date')} AS batch FROM qp),
bounds AS (SELECT * FROM (VALUES {", ".join(f"('{y}Q{q}', DATE '{_q_bounds(y, q)[0]}', DATE '{_q_bounds(y, q)[1]}')"
                                             for y, q in _QUARTERS)}) b(batch, lo, hi)),
daily_sellers AS (SELECT DISTINCT user_token FROM seller_daily),
cb_sellers AS (SELECT DISTINCT user_token FROM chargebacks),
g AS (
  SELECT c.batch, c.unit_token,
    (SELECT sum(CASE WHEN d.payment_trx_recognized_date BETWEEN b.lo AND b.hi
                     THEN d.gpv_payment_amount_base_unit_usd ELSE 0 END)
       FROM seller_daily d WHERE d.user_token = c.unit_token) AS gpv,
    (SELECT sum(CASE WHEN x.payment_created_at BETWEEN CAST(b.lo AS TIMESTAMP) AND CAST(b.hi AS TIMESTAMP)
                     THEN x.chargeback_cents ELSE 0 END)
       FROM chargebacks x WHERE x.user_token = c.unit_token) AS cb,
    (SELECT sum(CASE WHEN x.payment_created_at BETWEEN CAST(b.lo AS TIMESTAMP) AND CAST(b.hi AS TIMESTAMP)
                     THEN x.loss_cents ELSE 0 END)
       FROM chargebacks x WHERE x.user_token = c.unit_token) AS loss
  FROM c JOIN bounds b ON b.batch = c.batch
),
m AS (SELECT batch, unit_token, {_dollars('gpv')} AS gpv_dllr, {_dollars('cb')} AS cb_dllr,
        {_dollars('loss')} AS loss_dllr FROM g)
SELECT batch, unit_token, gpv_dllr,
  CASE WHEN gpv_dllr * 4 < 100000 THEN '0.<100k'
       WHEN gpv_dllr * 4 < 250000 THEN '1.100k - 250k'
       WHEN gpv_dllr * 4 < 1000000 THEN '2.250k - 1M'
       WHEN gpv_dllr * 4 < 2000000 THEN '3.1M - 2M'
       WHEN gpv_dllr * 4 >= 2000000 THEN '4.over 2M' END AS annualized_gpv_band,
  cb_dllr, loss_dllr
FROM m"""

RULE_HITS_BY_RULE_SQL = f"""SELECT rule_name, {_QTR.format(d='CAST(epoch_ms(created_at_millis) AS DATE)')} AS quarter,
  count(*) AS result_cnt, count(*) FILTER (WHERE rule_outcome = 'FLAG') AS flag_cnt,
  count(DISTINCT user_token) AS seller_cnt,
  count(DISTINCT user_token) FILTER (WHERE rule_outcome = 'FLAG') AS flagged_seller_cnt
FROM rule_results WHERE created_at_millis IS NOT NULL GROUP BY 1, 2"""

WEEKLY_RULE_SELLERS_SQL = """SELECT CAST(date_trunc('week', epoch_ms(created_at_millis)) AS DATE) AS week_start,
  count(*) AS result_cnt, count(DISTINCT user_token) AS seller_cnt,
  count(*) FILTER (WHERE rule_outcome = 'FLAG') AS flag_cnt
FROM rule_results WHERE created_at_millis IS NOT NULL GROUP BY 1"""

RULE_FLAG_LOSS_FOLLOWUP_SQL = """WITH f AS (
  SELECT rule_result_id, rule_name, user_token, epoch_ms(created_at_millis) AS t FROM rule_results
  WHERE rule_outcome = 'FLAG' AND user_token IS NOT NULL AND created_at_millis IS NOT NULL
),
l AS (SELECT DISTINCT * FROM chargebacks WHERE loss_cents > 0)
SELECT rule_name, count(*) AS flag_cnt,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.user_token = f.user_token
    AND l.chargeback_created_at > f.t AND l.chargeback_created_at <= f.t + INTERVAL 90 DAY)) AS followed_cnt,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.user_token = f.user_token
    AND l.chargeback_created_at > f.t AND l.chargeback_created_at <= f.t + INTERVAL 90 DAY)) / count(*)
    AS followed_share
FROM f GROUP BY 1"""

PAYMENT_REPEAT_REPORT_SQL = """WITH g AS (
  SELECT payment_id, count(*) AS row_cnt, count(DISTINCT (payment_id, unit_token, payment_created_at,
    payment_trx_recognized_date, currency_code, is_gpv, product_name, amount_base_unit_usd)) AS variants,
    any_value(unit_token) AS tok, any_value(amount_base_unit_usd) AS amt
  FROM payments GROUP BY 1 HAVING count(*) >= 2
)
SELECT payment_id, row_cnt, variants = 1 AS all_equal,
  CASE WHEN variants = 1 THEN tok END AS unit_token, CASE WHEN variants = 1 THEN amt END AS amount_base_unit_usd
FROM g"""

ORPHAN_CHARGEBACKS_SQL = """SELECT DISTINCT chargeback_id, payment_id, user_token, chargeback_cents,
  CASE WHEN payment_id IS NULL THEN 'missing_payment_id' ELSE 'unknown_payment' END AS issue
FROM chargebacks c
WHERE payment_id IS NULL OR NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = c.payment_id)"""

CHARGEBACKS_WITH_PAYMENT_SQL = """WITH c AS (SELECT DISTINCT * FROM chargebacks),
p AS (SELECT DISTINCT payment_id, unit_token, product_name, currency_code, payment_trx_recognized_date
      FROM payments)
SELECT c.chargeback_id, c.payment_id, c.user_token, c.chargeback_cents, c.loss_cents,
  p.product_name, p.currency_code, p.payment_trx_recognized_date,
  CASE WHEN p.payment_id IS NULL THEN NULL WHEN p.unit_token IS NULL THEN false
       ELSE p.unit_token = c.user_token END AS token_matches
FROM c LEFT JOIN p ON p.payment_id = c.payment_id"""

EXPOSURE_SNAPSHOT_CONFLICTS_SQL = """SELECT user_token, cohort_date, count(*) AS row_cnt,
  count(DISTINCT coalesce(CAST(non_delivery_exposure AS VARCHAR), '<null>')) AS value_cnt,
  min(non_delivery_exposure) AS min_exposure, max(non_delivery_exposure) AS max_exposure
FROM exposure_snapshots GROUP BY 1, 2 HAVING count(*) >= 2"""

REVIEW_TIE_REPORT_SQL = """WITH m AS (SELECT user_token, max(updated_at) AS t FROM risk_reviews GROUP BY 1)
SELECT m.user_token, m.t AS latest_updated_at, count(*) AS tied_cnt,
  count(DISTINCT r.credit_risk_rating) AS rating_cnt
FROM m JOIN risk_reviews r ON r.user_token = m.user_token AND r.updated_at = m.t
GROUP BY 1, 2 HAVING count(*) >= 2"""

SELLER_LATEST_RATING_SQL = """WITH m AS (SELECT user_token, max(updated_at) AS t FROM risk_reviews GROUP BY 1)
SELECT m.user_token, r.review_id, r.updated_at, r.credit_risk_rating,
  CASE r.credit_risk_rating WHEN 'MINIMAL' THEN 1 WHEN 'LOW' THEN 2 WHEN 'MEDIUM' THEN 3
    WHEN 'HIGH' THEN 4 WHEN 'CRITICAL' THEN 5 END AS sqrr
FROM m LEFT JOIN risk_reviews r ON r.user_token = m.user_token AND r.updated_at = m.t"""

_INPUT_COLUMNS = {
    "payments": ["payment_id", "unit_token", "payment_created_at", "payment_trx_recognized_date",
                 "currency_code", "is_gpv", "product_name", "amount_base_unit_usd"],
    "seller_daily": ["user_token", "payment_trx_recognized_date", "gpv_payment_amount_base_unit_usd",
                     "gpv_payment_cnt"],
    "chargebacks": ["chargeback_id", "payment_id", "user_token", "payment_created_at", "chargeback_created_at",
                    "reason_code", "chargeback_cents", "loss_cents"],
    "exposure_snapshots": ["user_token", "cohort_date", "non_delivery_exposure"],
    "risk_reviews": ["review_id", "user_token", "created_at", "updated_at", "credit_risk_rating", "case_status"],
    "rule_results": ["rule_result_id", "user_token", "rule_name", "rule_outcome", "created_at_millis"],
}

INPUT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_cnt, "
    f"count(*) - count({c}) AS null_cnt, count(DISTINCT {c}) AS distinct_cnt FROM {t}"
    for t, cols in _INPUT_COLUMNS.items() for c in cols)

SELLER_DIMENSION_SQL = """WITH s AS (
  SELECT unit_token AS t FROM payments UNION SELECT user_token FROM seller_daily
  UNION SELECT user_token FROM chargebacks UNION SELECT user_token FROM exposure_snapshots
  UNION SELECT user_token FROM risk_reviews UNION SELECT user_token FROM rule_results
)
SELECT t AS seller_token,
  (SELECT min(payment_trx_recognized_date) FROM payments WHERE unit_token = t) AS first_payment_date,
  (SELECT max(payment_trx_recognized_date) FROM payments WHERE unit_token = t) AS last_payment_date,
  (SELECT count(*) FROM payments WHERE unit_token = t) AS payment_rows,
  (SELECT count(*) FROM seller_daily WHERE user_token = t) AS daily_rows,
  (SELECT count(*) FROM chargebacks WHERE user_token = t) AS chargeback_rows,
  (SELECT count(*) FROM exposure_snapshots WHERE user_token = t) AS snapshot_rows,
  (SELECT count(*) FROM risk_reviews WHERE user_token = t) AS review_rows,
  (SELECT count(*) FROM rule_results WHERE user_token = t) AS rule_rows
FROM s WHERE t IS NOT NULL"""

SELLER_DAILY_RECONCILIATION_SQL = """WITH p AS (
  SELECT unit_token AS user_token, payment_trx_recognized_date AS day,
    sum(coalesce(amount_base_unit_usd, 0)) AS payment_cents
  FROM (SELECT DISTINCT * FROM payments) WHERE is_gpv = 1 AND unit_token IS NOT NULL GROUP BY 1, 2
),
d AS (
  SELECT user_token, payment_trx_recognized_date AS day,
    sum(coalesce(gpv_payment_amount_base_unit_usd, 0)) AS daily_cents
  FROM seller_daily GROUP BY 1, 2
)
SELECT coalesce(p.user_token, d.user_token) AS user_token, coalesce(p.day, d.day) AS day,
  CAST(p.payment_cents AS BIGINT) AS payment_cents, CAST(d.daily_cents AS BIGINT) AS daily_cents,
  CAST(coalesce(d.daily_cents, 0) - coalesce(p.payment_cents, 0) AS BIGINT) AS diff_cents
FROM p FULL OUTER JOIN d ON p.user_token = d.user_token AND p.day = d.day
WHERE coalesce(d.daily_cents, 0) <> coalesce(p.payment_cents, 0)"""

SELLER_QUARTER_VOLUME_SQL = f"""SELECT user_token, {_QTR.format(d='payment_trx_recognized_date')} AS quarter,
  {_dollars('sum(gpv_payment_amount_base_unit_usd)')} AS gpv_dllr,
  CAST(sum(gpv_payment_cnt) AS BIGINT) AS payment_cnt, count(*) AS day_rows
FROM seller_daily GROUP BY 1, 2"""

WEEKLY_PORTFOLIO_EXPOSURE_SQL = """SELECT cohort_date, count(DISTINCT user_token) AS seller_cnt,
  count(DISTINCT user_token) FILTER (WHERE non_delivery_exposure > 0) AS exposed_cnt,
  CAST(sum(non_delivery_exposure) AS DECIMAL(38,2)) AS exposure_dllr
FROM (SELECT DISTINCT * FROM exposure_snapshots) GROUP BY 1"""

RATING_TRANSITION_COUNTS_SQL = """WITH r AS (
  SELECT user_token, CASE credit_risk_rating WHEN 'MINIMAL' THEN 1 WHEN 'LOW' THEN 2 WHEN 'MEDIUM' THEN 3
    WHEN 'HIGH' THEN 4 WHEN 'CRITICAL' THEN 5 END AS sqrr,
    row_number() OVER (PARTITION BY user_token ORDER BY updated_at, review_id) AS i
  FROM risk_reviews WHERE updated_at IS NOT NULL
)
SELECT a.sqrr AS from_sqrr, b.sqrr AS to_sqrr, count(*) AS pair_cnt
FROM r a JOIN r b ON a.user_token = b.user_token AND b.i = a.i + 1
GROUP BY 1, 2"""
