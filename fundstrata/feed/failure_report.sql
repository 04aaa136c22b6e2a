-- The endpoints that failed or were skipped on the audit log's last day.
WITH audit AS (
    SELECT *, (created_timestamp AT TIME ZONE 'UTC')::DATE AS run_day FROM feed_audit_log
),
failures AS (
    SELECT endpoint_url, status, max(run_id) AS run_id, max(created_timestamp) AS created_timestamp
    FROM audit
    WHERE run_day = (SELECT max(run_day) FROM audit)
        AND (starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED'))
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM failures) AS total_failed_count
FROM failures
ORDER BY status, endpoint_url NULLS FIRST
