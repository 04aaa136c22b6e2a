-- The firm, owner and territory that each investment is credited to.
WITH investments AS (
    SELECT * FROM crm_investment_extracts
    QUALIFY row_number() OVER (PARTITION BY investment_id ORDER BY system_modstamp DESC, extracted_at DESC) = 1
        AND NOT is_deleted
),
contact_versions AS (
    SELECT * FROM crm_contacts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY crm_contact_id, start_at ORDER BY store DESC) = 1
),
account_versions AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY account_id, start_at ORDER BY store DESC) = 1
),
deposits AS (
    SELECT investment_id, deposit_date, original_capital, rep_contact_id,
        (deposit_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS moment
    FROM investments
),
employed AS (
    SELECT deposits.*, account_id AS credited_account_id
    FROM deposits LEFT JOIN contact_versions
        ON crm_contact_id = rep_contact_id AND start_at <= moment AND moment < coalesce(end_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY investment_id ORDER BY start_at DESC) = 1
)
SELECT investment_id, deposit_date, original_capital, credited_account_id, owner_id, territory
FROM employed LEFT JOIN account_versions
    ON account_id = credited_account_id AND start_at <= moment AND moment < coalesce(end_at, 'infinity')
QUALIFY row_number() OVER (PARTITION BY investment_id ORDER BY start_at DESC) = 1
