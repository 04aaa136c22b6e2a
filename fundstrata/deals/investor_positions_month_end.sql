-- Every investor's open positions at the month ends of the first half of 2025.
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
month_ends AS (
    SELECT last_day(make_date(2025, number, 1)) AS month_end FROM range(1, 7) numbers(number)
),
states AS (
    SELECT * FROM changes JOIN month_ends ON snapshot_date <= month_end
    QUALIFY step = max(step) OVER (PARTITION BY deal_id, investor_id, fund_id, month_end)
)
SELECT investor_id, month_end, count(*) AS open_positions, count(DISTINCT deal_id) AS deals,
    coalesce(sum(try_cast(regexp_extract(deal_size_mn, '^\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2))), 0)::DECIMAL(28, 2)
        AS size_mn
FROM states
WHERE NOT deleted
GROUP BY investor_id, month_end
