-- Late and contradictory changes per delivery date.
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
compared AS (
    SELECT *, NOT lag(deleted, 1, true) OVER (PARTITION BY deal_id, investor_id, fund_id ORDER BY step) AS was_open
    FROM daily
)
SELECT snapshot_date, count(*) AS changes,
    count(*) FILTER (upper(change_action) = 'INSERTED' AND was_open) AS insert_while_open,
    count(*) FILTER (upper(change_action) = 'UPDATED' AND NOT was_open) AS update_while_absent,
    count(*) FILTER (deleted AND NOT was_open) AS delete_while_absent,
    count(*) FILTER (upper(coalesce(change_action, '')) NOT IN ('INSERTED', 'UPDATED', 'DELETED')) AS unknown_action,
    count(*) FILTER ((load_dts AT TIME ZONE 'UTC')::DATE > snapshot_date) AS late_changes
FROM compared
GROUP BY snapshot_date
