-- Every landed file with the bronze rows that came from it.
WITH files AS (
    SELECT run_id, api_domain, target_table, csv_text, (started_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
        target_table || '_' || run_id || '_' || strftime(snapshot_date, '%Y%m%d') || '.csv' AS file_name,
        regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM feed_calls
),
parsed AS (
    SELECT * EXCLUDE (csv_text, lines),
        [
            [
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || '|', '((?:"[^"]*"|[^"|])*)\|', 1)
            ]
            FOR line IN lines
        ] AS grid
    FROM files
),
records AS (
    SELECT * EXCLUDE (grid), grid[1] AS header, unnest(grid[2:]) AS fields FROM parsed
),
loaded AS (
    SELECT DISTINCT api_domain, target_table
    FROM endpoint_registry
    WHERE is_active AND target_table <> ''
        AND api_domain IN ('deals', 'funds', 'fund_managers', 'fund_performance', 'fund_service_providers',
            'investors', 'news_feeds', 'service_provider_contacts', 'dry_powder',
            'investment_consultants', 'benchmarks', 'transaction_service_providers')
),
bronze AS (
    SELECT run_id, count(*) AS loaded_rows, count(*) FILTER (len(fields) > len(header)) AS rescued_rows
    FROM records JOIN loaded USING (api_domain, target_table)
    GROUP BY run_id
)
SELECT api_domain || '/' || target_table || '/' || file_name AS file_path, snapshot_date, len(lines) - 1 AS records,
    coalesce(loaded_rows, 0) AS loaded_rows, coalesce(rescued_rows, 0) AS rescued_rows
FROM files LEFT JOIN bronze USING (run_id)
WHERE api_domain <> '' AND target_table <> '' AND len(lines) > 1
