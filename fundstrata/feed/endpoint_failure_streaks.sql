-- The stretches of run days on which a table had no success.
WITH audit AS (
    SELECT *, (created_timestamp AT TIME ZONE 'UTC')::DATE AS run_day FROM feed_audit_log
),
runs AS (
    SELECT * FROM audit
    WHERE target_table <> ''
        AND (status = 'SUCCESS' OR starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED'))
),
run_days AS (
    SELECT target_table, run_day, bool_or(status = 'SUCCESS') AS good FROM runs GROUP BY ALL
),
numbered AS (
    SELECT *, sum(good::INT) OVER by_day AS good_so_far, lead(run_day) OVER by_day AS next_day
    FROM run_days
    WINDOW by_day AS (PARTITION BY target_table ORDER BY run_day)
)
SELECT target_table, min(run_day) AS first_day, max(run_day) AS last_day,
    count(DISTINCT run_day)::INT AS bad_days, count(DISTINCT run_id) AS failed_runs,
    last(next_day ORDER BY run_day) AS recovered_on
FROM numbered JOIN runs USING (target_table, run_day)
WHERE NOT good
GROUP BY target_table, good_so_far
