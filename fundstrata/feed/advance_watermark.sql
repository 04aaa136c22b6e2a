-- Every endpoint's cursor before and after the recorded calls.
WITH calls AS (
    SELECT *,
        concat_ws(', ',
            CASE WHEN coalesce(endpoint_url, '') = '' THEN 'endpoint_url' END,
            CASE WHEN coalesce(api_domain, '') = '' THEN 'api_domain' END,
            CASE WHEN coalesce(target_table, '') = '' THEN 'target_table' END,
            CASE WHEN coalesce(api_version_used, 0) = 0 THEN 'api_version_used' END) AS missing
    FROM feed_calls
),
offered AS (
    SELECT run_id, target_table, attempt::INT AS attempt, replies[attempt].http_status AS http_status,
        replies[attempt].exception_type AS exception_type, replies[attempt].exception_text AS exception_text,
        CASE
            WHEN http_status = 200 THEN 'ok'
            WHEN http_status = 401 THEN 'expired'
            WHEN http_status IN (429, 500, 502, 503, 504) THEN 'transient'
            WHEN http_status IS NOT NULL THEN 'refused'
            WHEN exception_type <> 'Timeout' THEN 'error'
            ELSE 'timeout'
        END AS outcome
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM calls WHERE missing = '')
),
attempts AS (
    SELECT * FROM offered
    QUALIFY attempt <= min(CASE WHEN outcome IN ('ok', 'refused', 'error') THEN attempt ELSE 3 END)
        OVER (PARTITION BY run_id)
),
succeeded AS (
    SELECT * FROM feed_calls WHERE run_id IN (SELECT run_id FROM attempts WHERE outcome = 'ok')
),
cursors AS (
    SELECT target_table, strftime((max(started_at) AT TIME ZONE 'UTC')::DATE, '%Y%m%d')::INT AS next_cursor
    FROM succeeded WHERE is_incremental GROUP BY target_table
)
SELECT source_system, api_name, endpoint_url, target_table, last_watermark_value AS watermark_before,
    coalesce(next_cursor, last_watermark_value) AS watermark_after
FROM endpoint_registry LEFT JOIN cursors USING (target_table)
