-- Which account field changed when.
WITH account_versions AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY account_id, start_at ORDER BY store DESC) = 1
)
SELECT account_id, start_at AS changed_at, column_name, lag(new_value) OVER in_order AS old_value, new_value
FROM account_versions UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
    account_name, record_type_id, parent_id, owner_id, firm_crd, funds_available, relationship_status, territory))
WINDOW in_order AS (PARTITION BY account_id, column_name ORDER BY start_at)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
