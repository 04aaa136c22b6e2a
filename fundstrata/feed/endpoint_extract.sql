-- The audit row of every recorded call.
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
settled AS (
    SELECT run_id,
        arg_max(CASE
            WHEN http_status = 403 THEN 'SKIPPED_403'
            WHEN outcome = 'ok' THEN 'SUCCESS'
            WHEN outcome = 'refused' THEN 'FAILED_' || http_status
            WHEN outcome = 'error' THEN 'FAILED_EXCEPTION'
            WHEN outcome = 'timeout' THEN 'FAILED_TIMEOUT'
            ELSE 'FAILED_RETRIES_EXHAUSTED'
        END, attempt) AS verdict,
        arg_max(CASE
            WHEN http_status = 403 THEN '403 Forbidden - Access denied'
            WHEN outcome = 'expired' THEN '401 Token Expired'
            WHEN outcome = 'transient' THEN http_status || ' Transient API Error'
            WHEN outcome = 'refused' THEN http_status || ' Unhandled response'
            WHEN outcome = 'error' THEN exception_type || ': ' || left(coalesce(exception_text, ''), 500)
            WHEN outcome = 'timeout' THEN 'Timeout on attempt ' || attempt
        END, attempt) AS last_error
    FROM attempts GROUP BY run_id
)
SELECT coalesce(api_domain, '') AS api_domain, coalesce(endpoint_url, '') AS endpoint_url,
    coalesce(target_table, '') AS target_table,
    coalesce(CASE WHEN verdict = 'SUCCESS' THEN last_watermark_value::VARCHAR END, '') AS watermark_used,
    coalesce(verdict, 'SKIPPED') AS status,
    coalesce(status || ': ' || coalesce(last_error, 'Missing required fields: ' || nullif(missing, '')), '')
        AS error_message,
    run_id::VARCHAR AS run_id, started_at AS created_timestamp
FROM calls LEFT JOIN settled USING (run_id)
