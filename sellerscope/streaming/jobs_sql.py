"""What each maintained table must equal once all input has arrived, stated
as plain SQL (DuckDB dialect) over the raw input tables."""

from sellerscope.plans.analytics_sql import API_HALF_YEARS_SQL

STREAM_COHORT_MEMBERSHIP_SQL = API_HALF_YEARS_SQL

STREAM_SELLER_DAILY_TOTALS_SQL = """SELECT unit_token, payment_trx_recognized_date,
  sum(amount_base_unit_usd) AS gpv_cents, count(*) AS payment_cnt
FROM (SELECT DISTINCT * FROM payments) WHERE is_gpv = 1 AND unit_token IS NOT NULL GROUP BY 1, 2"""

STREAM_WEEKLY_RULE_SELLERS_SQL = """SELECT CAST(date_trunc('week', epoch_ms(created_at_millis)) AS DATE) AS week_start,
  count(*) AS result_cnt, count(DISTINCT user_token) AS seller_cnt,
  count(*) FILTER (WHERE rule_outcome = 'FLAG') AS flag_cnt
FROM rule_results WHERE created_at_millis IS NOT NULL GROUP BY 1"""

STREAM_CHARGEBACK_TOTALS_SQL = """SELECT user_token,
  CAST(year(CAST(payment_created_at AS DATE)) AS VARCHAR)
    || CASE WHEN month(CAST(payment_created_at AS DATE)) <= 6 THEN 'H1' ELSE 'H2' END AS batch,
  count(*) AS cb_cnt,
  CAST(CAST(sum(chargeback_cents) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS cb_dllr,
  CAST(CAST(sum(loss_cents) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS loss_dllr
FROM (SELECT DISTINCT * FROM chargebacks)
WHERE CAST(payment_created_at AS DATE) BETWEEN DATE '2018-07-01' AND DATE '2021-12-31'
GROUP BY 1, 2"""

PAYMENTS_INGEST_SQL = """SELECT DISTINCT payment_id, unit_token, payment_created_at, payment_trx_recognized_date,
  currency_code, is_gpv, product_name, amount_base_unit_usd FROM payments"""

LATEST_RATING_UPSERT_SQL = """WITH m AS (SELECT user_token, max(updated_at) AS t FROM risk_reviews GROUP BY 1)
SELECT m.user_token, r.review_id, r.updated_at, r.credit_risk_rating,
  CASE r.credit_risk_rating WHEN 'MINIMAL' THEN 1 WHEN 'LOW' THEN 2 WHEN 'MEDIUM' THEN 3
    WHEN 'HIGH' THEN 4 WHEN 'CRITICAL' THEN 5 END AS sqrr
FROM m LEFT JOIN risk_reviews r ON r.user_token = m.user_token AND r.updated_at = m.t"""

EXPOSURE_LATEST_UPSERT_SQL = """WITH m AS (SELECT user_token, max(cohort_date) AS d FROM exposure_snapshots GROUP BY 1)
SELECT m.user_token, m.d AS latest_date, max(e.non_delivery_exposure) AS presale_dllr, count(*) AS row_cnt
FROM m JOIN exposure_snapshots e ON e.user_token = m.user_token AND e.cohort_date = m.d
GROUP BY 1, 2"""

INCREMENTAL_PERIOD_SUMS_SQL = """SELECT user_token,
  CAST(year(payment_trx_recognized_date) AS VARCHAR)
    || CASE WHEN month(payment_trx_recognized_date) <= 6 THEN 'H1' ELSE 'H2' END AS batch,
  CAST(CAST(sum(gpv_payment_amount_base_unit_usd) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS gpv_dllr,
  count(*) AS day_rows
FROM seller_daily
WHERE payment_trx_recognized_date BETWEEN DATE '2018-07-01' AND DATE '2021-12-31'
GROUP BY 1, 2"""
