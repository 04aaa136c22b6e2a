-- Each investor's five most frequent co-investors, by brute force.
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
members AS (
    SELECT DISTINCT deal_id, investor_id FROM states WHERE NOT deleted
)
SELECT mine.investor_id,
    row_number() OVER (PARTITION BY mine.investor_id ORDER BY count(*) DESC, theirs.investor_id)::INT AS partner_rank,
    theirs.investor_id AS partner_id, count(*) AS shared_deals
FROM members mine JOIN members theirs ON mine.deal_id = theirs.deal_id AND mine.investor_id <> theirs.investor_id
GROUP BY mine.investor_id, theirs.investor_id
QUALIFY partner_rank <= 5
