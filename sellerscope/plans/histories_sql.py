"""Results of :mod:`sellerscope.plans.histories` as SQL over the inputs."""

PAYMENT_RATING_HISTORY_SQL = """
WITH paid AS (SELECT DISTINCT payment_id, unit_token, payment_created_at FROM payments),
rated AS (
    SELECT user_token, decided_at, arg_max(coalesce(credit_risk_rating, ''), decision_id) AS rating
    FROM rating_decisions GROUP BY ALL),
exposed AS (
    SELECT user_token, cohort_date, max(non_delivery_exposure) AS presale_dllr
    FROM exposure_snapshots GROUP BY ALL)
SELECT payment_id, unit_token, payment_created_at, decided_at,
    CAST(list_position(['MINIMAL', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], rating) AS INT) AS sqrr,
    cohort_date AS snapshot_date, presale_dllr
FROM paid
ASOF LEFT JOIN rated ON unit_token = rated.user_token AND payment_created_at >= decided_at
ASOF LEFT JOIN exposed ON unit_token = exposed.user_token AND payment_created_at >= cohort_date
"""

EXPOSURE_CONCENTRATION_SQL = """
WITH sellers AS (
    SELECT cohort_date, user_token, max(non_delivery_exposure) AS dllr
    FROM exposure_snapshots GROUP BY ALL HAVING max(non_delivery_exposure) > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cohort_date ORDER BY dllr DESC) AS place,
        count(*) OVER (PARTITION BY cohort_date) AS exposed_cnt,
        sum(dllr) OVER (PARTITION BY cohort_date) AS all_dllr
    FROM sellers),
cut AS (SELECT *, (exposed_cnt * top_pct + 99) // 100 AS top_cnt FROM ranked, unnest([1, 5, 10]) AS t(top_pct))
SELECT cohort_date, top_pct, exposed_cnt, top_cnt, sum(dllr) AS top_dllr,
    CAST(sum(dllr) AS DOUBLE) / CAST(max(all_dllr) AS DOUBLE) AS top_share
FROM cut WHERE place <= top_cnt GROUP BY cohort_date, top_pct, exposed_cnt, top_cnt
"""
