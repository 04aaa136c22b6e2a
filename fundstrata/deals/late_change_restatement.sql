-- The positions whose state on 31 March 2025 was changed by later files.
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
reported AS (
    SELECT * FROM changes
    WHERE snapshot_date <= DATE '2025-03-31' AND load_dts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY step = max(step) OVER (PARTITION BY deal_id, investor_id, fund_id) AND NOT deleted
),
restated AS (
    SELECT * FROM changes
    WHERE snapshot_date <= DATE '2025-03-31'
    QUALIFY step = max(step) OVER (PARTITION BY deal_id, investor_id, fund_id) AND NOT deleted
)
SELECT deal_id, investor_id, fund_id,
    CASE WHEN reported.step IS NULL THEN 'added' WHEN restated.step IS NULL THEN 'removed' ELSE 'changed' END
        AS difference,
    reported.deal_status AS reported_status, reported.deal_size_mn AS reported_size,
    restated.deal_status AS restated_status, restated.deal_size_mn AS restated_size
FROM reported FULL JOIN restated USING (deal_id, investor_id, fund_id)
WHERE reported.payload IS DISTINCT FROM restated.payload
