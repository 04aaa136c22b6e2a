-- How the cursors of successful calls compare with the day of the success before them.
WITH runs AS (
    SELECT target_table, created_timestamp,
        try_strptime(regexp_extract(watermark_used, '^\d{8}$'), '%Y%m%d')::DATE AS cursor_day
    FROM feed_audit_log
    WHERE status = 'SUCCESS' AND target_table <> ''
    QUALIFY row_number() OVER (PARTITION BY target_table, created_timestamp ORDER BY cursor_day NULLS FIRST) = 1
),
compared AS (
    SELECT *, lag((created_timestamp AT TIME ZONE 'UTC')::DATE) OVER in_order AS read_until,
        min(coalesce(cursor_day, '-infinity'))
            OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS reached
    FROM runs
    WINDOW in_order AS (PARTITION BY target_table ORDER BY created_timestamp)
)
SELECT target_table,
    count(*) FILTER (cursor_day = read_until) AS seamless_calls,
    count(*) FILTER (cursor_day < read_until) AS overlapping_calls,
    count(*) FILTER (cursor_day > read_until) AS gapped_calls,
    coalesce(sum(cursor_day - read_until) FILTER (cursor_day > read_until), 0)::BIGINT AS days_skipped,
    min(read_until) FILTER (reached > read_until) AS refetch_from
FROM compared
WHERE cursor_day IS NOT NULL AND read_until IS NOT NULL
GROUP BY target_table
