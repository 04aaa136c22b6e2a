-- The version history of deal positions.
WITH changes AS (
    SELECT *, coalesce(upper(change_action) = 'DELETED', false) AS deleted,
        [investor_name, deal_date, deal_status, industry, deal_size_mn, stake_pct, notes] AS payload,
        row_number() OVER (
            PARTITION BY deal_id, investor_id, fund_id
            ORDER BY snapshot_date, load_dts, source_file, deleted, investor_name NULLS FIRST,
                deal_date NULLS FIRST, deal_status NULLS FIRST, industry NULLS FIRST, deal_size_mn NULLS FIRST,
                stake_pct NULLS FIRST, notes NULLS FIRST, change_action NULLS FIRST) AS step
    FROM deal_changes
    WHERE deal_id IS NOT NULL AND investor_id IS NOT NULL AND fund_id IS NOT NULL AND snapshot_date IS NOT NULL
),
daily AS (
    SELECT * FROM changes
    QUALIFY step = max(step) OVER (PARTITION BY deal_id, investor_id, fund_id, snapshot_date)
),
turns AS (
    SELECT * FROM daily
    WINDOW in_order AS (PARTITION BY deal_id, investor_id, fund_id ORDER BY step)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_order OR payload IS DISTINCT FROM lag(payload) OVER in_order
)
SELECT deal_id, investor_id, fund_id, investor_name, deal_date, deal_status, industry, deal_size_mn, stake_pct, notes,
    snapshot_date AS start_at,
    lead(snapshot_date) OVER (PARTITION BY deal_id, investor_id, fund_id ORDER BY step) AS end_at
FROM turns
QUALIFY NOT deleted
