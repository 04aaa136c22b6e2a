-- All records of the buyout files, bound by header name.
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
)
SELECT
    nullif(fields[list_position(header, 'DEAL ID')], '') AS deal_id,
    nullif(fields[list_position(header, 'TARGET NAME')], '') AS target_name,
    nullif(fields[list_position(header, 'DEAL DATE')], '') AS deal_date,
    nullif(fields[list_position(header, 'DEAL SIZE (MN)')], '') AS deal_size_mn,
    nullif(fields[list_position(header, 'SUMMARY')], '') AS summary,
    nullif(fields[list_position(header, 'LEAD SECTOR')], '') AS lead_sector,
    nullif(fields[list_position(header, 'ACTION')], '') AS change_action,
    len(fields) > len(header) AS rescued, file_name AS source_file, snapshot_date
FROM records
WHERE target_table = 'buyout_rounds'
