"""The weekly anomaly scores stated as one SQL statement over the raw inputs,
used by the tests to check the DataFrame version."""

CHARGEBACK_ANOMALY_SCORES_SQL = """
WITH cb AS (
    SELECT * FROM chargebacks QUALIFY row_number() OVER (PARTITION BY chargeback_id) = 1
), cb_w AS (
    SELECT user_token, CAST(date_trunc('week', CAST(chargeback_created_at AS DATE)) AS DATE) AS week_start,
           count(*) AS chargeback_cnt, sum(chargeback_cents) AS chargeback_cents, sum(loss_cents) AS loss_cents
    FROM cb GROUP BY 1, 2
), fl_w AS (
    SELECT user_token,
           CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(created_at_millis / 86400000) AS INTEGER)) AS DATE)
               AS week_start,
           count(*) AS flag_cnt
    FROM rule_results
    WHERE rule_outcome = 'FLAG' AND user_token IS NOT NULL AND created_at_millis IS NOT NULL
    GROUP BY 1, 2
), gpv_w AS (
    SELECT user_token, CAST(date_trunc('week', payment_trx_recognized_date) AS DATE) AS week_start,
           sum(gpv_payment_amount_base_unit_usd) AS gpv_cents
    FROM seller_daily GROUP BY 1, 2
), keys AS (
    SELECT user_token, week_start FROM cb_w
    UNION SELECT user_token, week_start FROM fl_w
    UNION SELECT user_token, week_start FROM gpv_w
), weeks AS (
    SELECT k.user_token, k.week_start,
           coalesce(g.gpv_cents, 0) AS gpv_cents,
           coalesce(c.chargeback_cnt, 0) AS chargeback_cnt,
           coalesce(c.chargeback_cents, 0) AS chargeback_cents,
           coalesce(c.loss_cents, 0) AS loss_cents,
           coalesce(f.flag_cnt, 0) AS flag_cnt
    FROM keys k
    LEFT JOIN cb_w c ON c.user_token = k.user_token AND c.week_start = k.week_start
    LEFT JOIN fl_w f ON f.user_token = k.user_token AND f.week_start = k.week_start
    LEFT JOIN gpv_w g ON g.user_token = k.user_token AND g.week_start = k.week_start
    WHERE k.user_token IS NOT NULL
), hist AS (
    SELECT *,
           CAST(datediff('day', min(week_start) OVER (PARTITION BY user_token), week_start) / 7 AS INTEGER)
               AS history_weeks,
           coalesce(sum(CAST(chargeback_cnt AS DOUBLE)) OVER w, 0) AS cs,
           coalesce(sum(CAST(chargeback_cnt AS DOUBLE) * chargeback_cnt) OVER w, 0) AS css,
           coalesce(sum(CAST(flag_cnt AS DOUBLE)) OVER w, 0) AS fs,
           coalesce(sum(CAST(flag_cnt AS DOUBLE) * flag_cnt) OVER w, 0) AS fss
    FROM weeks
    WINDOW w AS (PARTITION BY user_token ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), stats AS (
    SELECT *, cs / nullif(history_weeks, 0) AS cm, fs / nullif(history_weeks, 0) AS fm FROM hist
), scored AS (
    SELECT user_token, week_start, history_weeks,
           gpv_cents / 100.0 AS gpv_dllr, chargeback_cnt, chargeback_cents / 100.0 AS chargeback_dllr,
           loss_cents / 100.0 AS loss_dllr, flag_cnt,
           CASE WHEN history_weeks >= 4 THEN cm END AS chargeback_cnt_mean,
           CASE WHEN history_weeks >= 4 THEN fm END AS flag_cnt_mean,
           CASE WHEN history_weeks >= 4
                THEN (chargeback_cnt - cm) / greatest(sqrt(greatest(css / nullif(history_weeks, 0) - cm * cm, 0)), 1) END
               AS chargeback_score,
           CASE WHEN history_weeks >= 4
                THEN (flag_cnt - fm) / greatest(sqrt(greatest(fss / nullif(history_weeks, 0) - fm * fm, 0)), 1) END
               AS flag_score
    FROM stats
)
SELECT *,
       CASE WHEN chargeback_score IS NULL THEN flag_score
            WHEN flag_score IS NULL THEN chargeback_score
            ELSE greatest(chargeback_score, flag_score) END AS anomaly_score,
       coalesce(CASE WHEN chargeback_score IS NULL THEN flag_score
                     WHEN flag_score IS NULL THEN chargeback_score
                     ELSE greatest(chargeback_score, flag_score) END >= 3.0, false) AS is_anomaly
FROM scored
"""
