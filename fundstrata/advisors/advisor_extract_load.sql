-- What each month holds: the last upload of every file of its highest-numbered delivery that has a record.
WITH uploads AS (
    SELECT DISTINCT ON (file_name) file_name, ltrim(content, chr(65279)) AS content,
        regexp_extract(lower(file_name), '^(overall|vehicle)_(\d{8})_v(\d{1,18})_\d+\.csv$', ['kind', 'day', 'number'])
            AS named
    FROM advisor_files
    ORDER BY modified_at DESC, file_id DESC
),
parsed AS (
    SELECT file_name, 'advisor_' || named.kind AS extract_name, try_strptime(named.day, '%Y%m%d')::DATE AS as_of_date,
        try_cast(named.number AS BIGINT) AS delivery,
        [
            [trim(field, '"') FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
            FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')
        ] AS grid
    FROM uploads
    WHERE as_of_date IS NOT NULL
),
records AS (
    SELECT * EXCLUDE (grid), [replace(lower(name), ' ', '_') FOR name IN grid[1]] AS header, unnest(grid[2:]) AS fields
    FROM parsed
),
newest AS (
    SELECT * FROM records QUALIFY delivery = max(delivery) OVER (PARTITION BY extract_name, as_of_date)
)
SELECT extract_name, as_of_date, delivery, count(DISTINCT file_name) AS files, count(*) AS row_count,
    count(DISTINCT try_cast(fields[list_position(header, 'contact_id')] AS BIGINT)) AS advisors,
    max(try_cast(fields[list_position(header, 'aum')] AS DOUBLE)) AS max_aum
FROM newest
GROUP BY ALL
