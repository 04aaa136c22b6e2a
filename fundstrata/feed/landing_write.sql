-- The files that the extracts land as.
WITH files AS (
    SELECT run_id, api_domain, target_table, csv_text, (started_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
        target_table || '_' || run_id || '_' || strftime(snapshot_date, '%Y%m%d') || '.csv' AS file_name,
        regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM feed_calls
)
SELECT run_id, api_domain || '/' || target_table || '/' || file_name AS file_path, snapshot_date,
    len(lines) - 1 AS records, strlen(csv_text) AS size_bytes
FROM files
WHERE api_domain <> '' AND target_table <> '' AND len(lines) > 1
