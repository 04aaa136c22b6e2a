-- The complete account history.
SELECT DISTINCT * EXCLUDE (store)
FROM crm_accounts
WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
