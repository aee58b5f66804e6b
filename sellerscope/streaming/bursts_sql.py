"""Bursts of rule flags as SQL over the inputs, flag by flag."""

RULE_FLAG_BURSTS_SQL = """
WITH flags AS (
    SELECT user_token, rule_name, created_at_millis AS flagged,
        lag(created_at_millis) OVER (PARTITION BY user_token ORDER BY created_at_millis) AS before
    FROM rule_results
    WHERE rule_outcome = 'FLAG' AND user_token IS NOT NULL AND created_at_millis IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR flagged - before >= 86400000)
        OVER (PARTITION BY user_token ORDER BY flagged) AS burst
    FROM flags)
SELECT user_token, make_timestamp(min(flagged) * 1000) AS burst_start, make_timestamp(max(flagged) * 1000) AS burst_end,
    count(*) AS flag_cnt, count(DISTINCT rule_name) AS rule_cnt
FROM numbered GROUP BY user_token, burst
"""
