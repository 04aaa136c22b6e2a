-- The firms of every month, from the CRM as it stood then.
WITH account_versions AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY account_id, start_at ORDER BY store DESC) = 1
),
moments AS (
    SELECT DISTINCT as_of_date, (as_of_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS moment FROM advisor_vehicle
),
held AS (
    SELECT * FROM account_versions JOIN moments ON start_at <= moment AND moment < coalesce(end_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY as_of_date, account_id ORDER BY start_at DESC) = 1
),
held_types AS (
    SELECT * FROM crm_record_types JOIN moments ON start_at <= moment AND moment < coalesce(end_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY as_of_date, record_type_id ORDER BY start_at DESC) = 1
)
SELECT as_of_date, firm_crd, account_id, account_name, type_name AS institution_record_type,
    funds_available, owner_id, territory
FROM held LEFT JOIN held_types USING (as_of_date, record_type_id)
WHERE firm_crd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of_date, firm_crd ORDER BY last_modified_date DESC, account_id) = 1
