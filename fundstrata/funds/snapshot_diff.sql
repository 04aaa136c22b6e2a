-- The inserts, updates and deletes between consecutive snapshots.
WITH dates AS (
    SELECT DISTINCT snapshot_date FROM fund_snapshots WHERE snapshot_date IS NOT NULL
),
kept AS (
    SELECT *,
        [fund_name, manager_id, strategy, fund_status, fund_size_mn, management_fee_pct, carry_pct, terms_note]
            AS payload
    FROM fund_snapshots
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
SELECT snapshot_date, fund_id,
    CASE WHEN previous IS NULL THEN 'INSERTED' WHEN payload IS NULL THEN 'DELETED' ELSE 'UPDATED' END AS change_action,
    CASE WHEN change_action = 'UPDATED' THEN array_to_string([
        name
        FOR name, place IN ['fund_name', 'manager_id', 'strategy', 'fund_status', 'fund_size_mn',
            'management_fee_pct', 'carry_pct', 'terms_note']
        IF payload[place] IS DISTINCT FROM previous[place]
    ], ',') END AS changed_columns
FROM grid
WHERE payload IS DISTINCT FROM previous
