-- The feed values that do not fit the type their header name implies.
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
cells AS (
    SELECT run_id, header, unnest(fields) AS raw_value, generate_subscripts(fields, 1) AS place FROM records
)
SELECT run_id, coalesce(name, '_c' || (place - 1)) AS column_name, raw_value, count(*) AS occurrences
FROM (SELECT *, header[place] AS name FROM cells)
WHERE raw_value <> '' AND CASE
    WHEN name IS NULL THEN true
    WHEN ends_with(name, ' ID') THEN NOT regexp_full_match(raw_value, '\d{1,18}')
    WHEN contains(name, 'DATE') THEN NOT regexp_full_match(raw_value, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
        OR try_strptime(raw_value, ['%Y-%m-%d', '%m/%d/%Y']) IS NULL
    WHEN contains(name, '(') THEN NOT regexp_full_match(raw_value, '\d{1,12}(\.\d\d?)?')
    ELSE false
END
GROUP BY ALL
