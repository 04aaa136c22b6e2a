-- The landed files whose header differs from their table's previous one.
WITH answered AS (
    SELECT *, [
        coalesce(reply.http_status, 0) FOR reply IN replies[:3]
        IF coalesce(reply.http_status NOT IN (401, 429, 500, 502, 503, 504), reply.exception_type <> 'Timeout')
    ][1] AS final_status
    FROM feed_calls
    WHERE endpoint_url <> '' AND api_domain <> '' AND target_table <> '' AND api_version_used <> 0
),
headers AS (
    SELECT target_table, run_id, started_at, regexp_extract(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS line,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || '|', '((?:"[^"]*"|[^"|])*)\|', 1)
        ] AS header
    FROM answered
    WHERE final_status = 200 AND len(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')) > 1
),
compared AS (
    SELECT *, lag(header) OVER (PARTITION BY target_table ORDER BY started_at, run_id) AS previous FROM headers
)
SELECT target_table, run_id, started_at,
    nullif(array_to_string([n FOR n IN header IF NOT list_contains(previous, n)], '|'), '') AS added_columns,
    nullif(array_to_string([n FOR n IN previous IF NOT list_contains(header, n)], '|'), '') AS dropped_columns,
    [n FOR n IN header IF list_contains(previous, n)] <> [n FOR n IN previous IF list_contains(header, n)] AS reordered
FROM compared
WHERE header <> previous
