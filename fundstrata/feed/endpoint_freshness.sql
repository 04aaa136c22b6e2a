-- How far each active endpoint is behind.
WITH audit AS (
    SELECT *, (created_timestamp AT TIME ZONE 'UTC')::DATE AS run_day FROM feed_audit_log
),
latest AS (
    SELECT target_table, max(created_timestamp) AS last_run,
        max(created_timestamp) FILTER (status = 'SUCCESS') AS last_success,
        ((SELECT max(run_day) FROM audit) - max(run_day) FILTER (status = 'SUCCESS'))::INT AS days_behind
    FROM audit GROUP BY target_table
)
SELECT source_system, api_name, endpoint_url, target_table, last_run, last_success, days_behind,
    coalesce(days_behind >= CASE WHEN refresh_frequency = 'weekly' THEN 7 ELSE 1 END, true) AS overdue
FROM endpoint_registry LEFT JOIN latest USING (target_table)
WHERE is_active
