-- Each position with its fund's terms when it first appeared.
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
dates AS (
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
opened AS (
    SELECT deal_id, investor_id, fund_id, min(snapshot_date) AS opened_on FROM changes WHERE NOT deleted GROUP BY ALL
),
dated AS (
    SELECT *, (SELECT max(snapshot_date) FROM dates WHERE snapshot_date <= opened_on) AS terms_date FROM opened
)
SELECT deal_id, investor_id, dated.fund_id, opened_on, terms_date, fund_status, management_fee_pct, carry_pct
FROM dated LEFT JOIN kept ON kept.fund_id = dated.fund_id AND kept.snapshot_date = terms_date
