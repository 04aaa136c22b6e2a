-- The version history of funds, without the rows that arrived too late for their daily run.
WITH arrivals AS (
    SELECT *, (load_dts AT TIME ZONE 'UTC')::DATE AS arrival_day FROM fund_snapshots
),
counted AS (
    SELECT * FROM arrivals mine
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT snapshot_date, arrival_day FROM arrivals) other
        WHERE other.snapshot_date >= mine.snapshot_date AND other.arrival_day < mine.arrival_day)
),
dates AS (
    SELECT DISTINCT snapshot_date FROM counted WHERE snapshot_date IS NOT NULL
),
kept AS (
    SELECT *,
        [fund_name, manager_id, strategy, fund_status, fund_size_mn, management_fee_pct, carry_pct, terms_note]
            AS payload
    FROM counted
    WHERE snapshot_date IS NOT NULL AND fund_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, fund_id
        ORDER BY load_dts DESC, source_file DESC, fund_name DESC NULLS LAST, manager_id DESC NULLS LAST,
            strategy DESC NULLS LAST, fund_status DESC NULLS LAST, fund_size_mn DESC NULLS LAST,
            management_fee_pct DESC NULLS LAST, carry_pct DESC NULLS LAST, terms_note DESC NULLS LAST) = 1
),
grid AS (
    SELECT *, lag(payload) OVER (PARTITION BY fund_id ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT fund_id, unnest((SELECT list(snapshot_date) FROM dates)) AS snapshot_date FROM kept)
    LEFT JOIN kept USING (fund_id, snapshot_date)
)
SELECT fund_id, fund_name, manager_id, strategy, fund_status, fund_size_mn, management_fee_pct, carry_pct, terms_note,
    snapshot_date AS start_at, lead(snapshot_date) OVER (PARTITION BY fund_id ORDER BY snapshot_date) AS end_at
FROM grid
WHERE payload IS DISTINCT FROM previous
QUALIFY payload IS NOT NULL
