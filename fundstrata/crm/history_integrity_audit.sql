-- The defects in account and contact histories.
WITH periods AS (
    SELECT 'account' AS object_name, account_id AS record_id, start_at, end_at
    FROM crm_accounts WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    UNION
    SELECT 'contact', crm_contact_id, start_at, end_at
    FROM crm_contacts WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
),
findings AS (
    SELECT object_name, record_id, [
        CASE
            WHEN row_number() OVER in_order = 1 THEN NULL
            WHEN lag(start_at) OVER in_order = start_at THEN 'same_start'
            WHEN coalesce(lag(end_at) OVER in_order > start_at, true) THEN 'overlap'
            WHEN lag(end_at) OVER in_order < start_at THEN 'gap'
        END,
        CASE WHEN end_at IS NULL AND sum((end_at IS NULL)::INT) OVER in_order > 1 THEN 'extra_open' END,
        CASE WHEN end_at <= start_at THEN 'empty' END
    ] AS problems
    FROM periods
    WINDOW in_order AS (PARTITION BY object_name, record_id ORDER BY start_at, end_at NULLS LAST)
)
SELECT object_name, record_id, problem, count(*) AS occurrences
FROM (SELECT object_name, record_id, unnest(problems) AS problem FROM findings)
WHERE problem IS NOT NULL
GROUP BY ALL
