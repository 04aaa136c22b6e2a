-- What each bronze table holds once all landed files are loaded.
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
)
SELECT api_domain, target_table,
    CASE WHEN count(run_id) > 0 THEN 'LOADED' ELSE 'SKIPPED' END AS status,
    count(DISTINCT run_id) AS files, count(run_id) AS bronze_rows,
    coalesce(list_unique(flatten(list(DISTINCT header))), 0)::INT AS feed_columns,
    coalesce(sum(len([field FOR field IN fields[:len(header)] IF field <> ''])), 0)::BIGINT AS filled_cells,
    count(*) FILTER (len(fields) > len(header)) AS rescued_rows,
    min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM loaded LEFT JOIN records USING (api_domain, target_table)
GROUP BY api_domain, target_table
