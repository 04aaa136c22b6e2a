-- How well each endpoint's key list identifies the records of a file.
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
keyed AS (
    SELECT api_domain, target_table, [trim(name, ' ') FOR name IN string_split(primary_key_columns, ',')] AS key_names
    FROM endpoint_registry
    WHERE is_active
    QUALIFY count(*) OVER (PARTITION BY target_table) = 1 AND is_incremental IS NOT NULL AND key_names IS NOT NULL
),
per_key AS (
    SELECT target_table, run_id, [nullif(fields[list_position(header, name)], '') FOR name IN key_names] AS parts,
        count(*) AS copies,
        count(DISTINCT [nullif(fields[place], '') FOR place IN range(1, len(header) + 1)]) AS variants
    FROM records JOIN loaded USING (api_domain, target_table) JOIN keyed USING (api_domain, target_table)
    GROUP BY ALL
),
counts AS (
    SELECT target_table, sum(copies)::BIGINT AS records,
        coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS keyless_records,
        count(*) FILTER (complete AND copies > 1) AS repeated_keys,
        count(*) FILTER (complete AND variants > 1) AS conflicting_keys
    FROM (SELECT *, list_count(parts) = len(parts) AS complete FROM per_key)
    GROUP BY target_table
),
active AS (
    SELECT target_table, count(*) AS endpoints
    FROM endpoint_registry WHERE is_active AND target_table <> '' GROUP BY ALL
)
SELECT * EXCLUDE (endpoints),
    CASE
        WHEN endpoints > 1 THEN 'several active endpoints deliver into it'
        WHEN NOT EXISTS (FROM keyed WHERE keyed.target_table = active.target_table)
            THEN 'it has no key list or no load mode'
        WHEN records IS NULL THEN 'it has no bronze table'
    END AS unchecked_reason
FROM active LEFT JOIN counts USING (target_table)
