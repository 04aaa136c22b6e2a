-- The unbroken periods in which each firm could sell the campaign's funds.
WITH account_versions AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY account_id, start_at ORDER BY store DESC) = 1
),
spans AS (
    SELECT account_id, start_at, coalesce(end_at, 'infinity') AS ends
    FROM account_versions
    WHERE ends > start_at AND (contains(funds_available, 'OZ') OR contains(funds_available, 'All Funds'))
),
flagged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM spans earlier
        WHERE earlier.account_id = spans.account_id AND earlier.start_at < spans.start_at
            AND earlier.ends >= spans.start_at) AS opens
    FROM spans
)
SELECT account_id, min(start_at) AS eligible_from, nullif(max(ends), 'infinity') AS eligible_to, count(*) AS versions
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY start_at) AS period FROM flagged)
GROUP BY account_id, period
