-- How each key rule fares on each delivery date.
WITH checks AS (
    SELECT snapshot_date, deal_id IS NULL OR investor_id IS NULL OR fund_id IS NULL AS dropped,
        unnest(['deal_id_not_null', 'investor_id_not_null', 'fund_id_not_null']) AS rule_name,
        unnest([deal_id IS NULL, investor_id IS NULL, fund_id IS NULL]) AS fails
    FROM deal_changes
)
SELECT snapshot_date, rule_name,
    count(*) FILTER (fails) AS failed_rows, count(*) FILTER (NOT fails) AS passed_rows,
    count(*) FILTER (dropped) AS dropped_rows, count(*) FILTER (NOT dropped) AS kept_rows
FROM checks
GROUP BY ALL
