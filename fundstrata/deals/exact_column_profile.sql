-- The monthly column profile with exact distinct counts, which the estimates must come close to.
SELECT date_trunc('month', snapshot_date)::DATE AS snapshot_month, column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count, max(length(cell))::INT AS max_length,
    count(DISTINCT cell) AS distinct_values
FROM deal_changes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    deal_id, investor_id, fund_id, investor_name, deal_date, deal_status, industry, deal_size_mn, stake_pct, notes,
    change_action))
GROUP BY ALL
