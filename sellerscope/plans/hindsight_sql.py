"""Earlier states of disputes and reports as SQL over the inputs, worked out anew for each date."""

DISPUTE_LOSS_RESERVE_SQL = """
WITH d AS (SELECT DISTINCT chargeback_id, reason_code, chargeback_cents FROM chargebacks),
u AS (SELECT DISTINCT u.* FROM dispute_updates u SEMI JOIN d USING (chargeback_id)),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM u),
last_known AS (SELECT chargeback_id, arg_max(struct_pack(loss := known_loss_cents), (updated_at, dispute_update_id)).loss AS final FROM u GROUP BY 1),
states AS (
    SELECT m.month, u.chargeback_id, arg_max(struct_pack(loss := known_loss_cents), (updated_at, dispute_update_id)).loss AS loss
    FROM months m JOIN u ON u.updated_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
sums AS (
    SELECT month, reason_code, count(*) FILTER (loss IS NULL) AS open_cnt, sum(chargeback_cents) FILTER (loss IS NULL) AS open_cents,
        sum(loss) / nullif(sum(chargeback_cents) FILTER (loss IS NOT NULL), 0) AS loss_share,
        coalesce(sum(final) FILTER (loss IS NULL), 0) AS final_cents, count(*) FILTER (loss IS NULL AND final IS NULL) AS undecided_cnt
    FROM states JOIN d USING (chargeback_id) JOIN last_known USING (chargeback_id) GROUP BY 1, 2)
SELECT month, reason_code, open_cnt, CAST(open_cents / 100 AS DECIMAL(38,2)) AS open_dllr, loss_share, open_cents / 100 * loss_share AS reserve_dllr,
    CAST(final_cents / 100 AS DECIMAL(38,2)) AS final_loss_dllr, undecided_cnt
FROM sums WHERE open_cnt > 0
"""

REPORT_VINTAGES_SQL = """
WITH batches AS (
    SELECT year(d) || CASE WHEN month(d) = 1 THEN 'H1' ELSE 'H2' END AS batch, CAST(d AS DATE) AS first_day, CAST(d + INTERVAL 6 MONTH AS DATE) AS next_day
    FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 6 MONTH) g(d)),
reports AS (
    SELECT b.*, CAST(r AS DATE) AS report_date
    FROM batches b JOIN generate_series(TIMESTAMP '2019-07-01', TIMESTAMP '2022-07-01', INTERVAL 6 MONTH) g(r) ON r >= b.next_day),
dates AS (SELECT DISTINCT report_date FROM reports),
versions AS (
    SELECT DISTINCT payment_id, -1 AS change_id, payment_created_at AS known, '' AS change_type, unit_token, payment_trx_recognized_date AS day,
        currency_code, is_gpv, product_name, amount_base_unit_usd AS cents FROM payments
    UNION ALL
    SELECT DISTINCT payment_id, change_id, changed_at, change_type, unit_token, payment_trx_recognized_date,
        currency_code, is_gpv, product_name, amount_base_unit_usd FROM payment_changes),
held AS (
    SELECT report_date, v.* FROM dates JOIN versions v ON known < report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, payment_id ORDER BY change_id DESC) = 1),
sellers AS (
    SELECT batch, r.report_date, unit_token, sum(cents) AS api_cents
    FROM reports r JOIN held h ON h.report_date = r.report_date AND day >= first_day AND day < next_day
    WHERE change_type <> 'REMOVED' AND currency_code = 'USD' AND is_gpv = 1 AND contains(product_name, 'API') AND unit_token IS NOT NULL
    GROUP BY ALL),
disputes AS (SELECT DISTINCT chargeback_id, user_token, payment_created_at, chargeback_created_at, chargeback_cents FROM chargebacks),
losses AS (
    SELECT report_date, chargeback_id, arg_max(struct_pack(loss := known_loss_cents), (updated_at, dispute_update_id)).loss AS loss
    FROM dates JOIN dispute_updates ON updated_at < report_date GROUP BY 1, 2),
disputed AS (
    SELECT batch, r.report_date, user_token AS unit_token, sum(chargeback_cents) AS cb_cents, sum(loss) AS loss_cents
    FROM reports r
    JOIN disputes d ON d.payment_created_at >= first_day AND d.payment_created_at <= next_day - INTERVAL 1 DAY AND chargeback_created_at < r.report_date
    LEFT JOIN losses l ON l.report_date = r.report_date AND l.chargeback_id = d.chargeback_id
    GROUP BY ALL)
SELECT r.batch, r.report_date, count(s.unit_token) AS seller_cnt, CAST(coalesce(sum(api_cents), 0) / 100 AS DECIMAL(38,2)) AS api_dllr,
    CAST(coalesce(sum(cb_cents), 0) / 100 AS DECIMAL(38,2)) AS cb_dllr, CAST(coalesce(sum(loss_cents), 0) / 100 AS DECIMAL(38,2)) AS loss_dllr
FROM reports r LEFT JOIN sellers s USING (batch, report_date) LEFT JOIN disputed d USING (batch, report_date, unit_token)
GROUP BY ALL
"""
