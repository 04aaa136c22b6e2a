-- Distinct audit rows per domain and day, by outcome.
WITH audit AS (
    SELECT *, (created_timestamp AT TIME ZONE 'UTC')::DATE AS run_day FROM feed_audit_log
)
SELECT api_domain, run_day, count(*) AS entries,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (starts_with(status, 'FAILED')) AS failed,
    count(*) FILTER (starts_with(status, 'SKIPPED')) AS skipped,
    count(*) FILTER (status = 'SUCCESS' AND error_message <> '') AS recovered,
    max(created_timestamp) FILTER (starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED')) AS last_failure
FROM (SELECT DISTINCT * FROM audit)
GROUP BY api_domain, run_day
