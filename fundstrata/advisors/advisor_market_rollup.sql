-- Market totals by month, channel, territory and firm.
WITH figures AS (
    SELECT DISTINCT *, NOT starts_with(coalesce(contact_name, ''), 'House') AS is_advisor
    FROM advisor_overall
    WHERE as_of_date IS NOT NULL
)
SELECT as_of_date,
    CASE grouping(channel_name, territory_name, firm_crd)
        WHEN 0 THEN 'firm' WHEN 1 THEN 'territory' WHEN 3 THEN 'channel' ELSE 'all'
    END AS rollup_level,
    channel_name, territory_name, firm_crd, count(DISTINCT contact_id) FILTER (is_advisor) AS advisors,
    coalesce(sum(aum) FILTER (is_advisor), 0) AS aum,
    coalesce(sum(sales_12mo) FILTER (is_advisor), 0) AS sales_12mo,
    coalesce(sum(reds_12mo) FILTER (is_advisor), 0) AS reds_12mo,
    coalesce(sum(aum) FILTER (NOT is_advisor), 0) AS house_aum
FROM figures
GROUP BY as_of_date, ROLLUP (channel_name, territory_name, firm_crd)
