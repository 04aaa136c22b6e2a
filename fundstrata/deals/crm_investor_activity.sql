-- The current deal activity of the CRM firms that are linked to an investor.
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
states AS (
    SELECT * FROM changes QUALIFY step = max(step) OVER (PARTITION BY deal_id, investor_id, fund_id)
),
held AS (
    SELECT * FROM states WHERE NOT deleted
),
accounts AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_at DESC) = 1
)
SELECT account_id, feed_firm_id,
    (SELECT count(*) FROM held WHERE investor_id = feed_firm_id) AS open_positions,
    (SELECT count(DISTINCT deal_id) FROM held WHERE investor_id = feed_firm_id) AS deals,
    (SELECT industry FROM held WHERE investor_id = feed_firm_id AND industry IS NOT NULL
        GROUP BY industry ORDER BY count(*) DESC, industry LIMIT 1) AS top_industry,
    (SELECT max(snapshot_date) FROM states WHERE investor_id = feed_firm_id) AS last_change
FROM accounts
WHERE feed_firm_id IS NOT NULL
