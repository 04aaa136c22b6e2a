-- Whether the failed-endpoint alert fires on each day.
WITH audit AS (
    SELECT *, (created_timestamp AT TIME ZONE 'UTC')::DATE AS run_day FROM feed_audit_log
)
SELECT run_day AS alert_day,
    count(DISTINCT (endpoint_url, status))
        FILTER (starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED')) AS total_failed_count,
    CASE WHEN total_failed_count >= 1 THEN 'TRIGGERED' ELSE 'OK' END AS alert_state
FROM audit
GROUP BY run_day
