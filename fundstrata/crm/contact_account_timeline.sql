-- Each contact's firm attributes in every period.
WITH contact_versions AS (
    SELECT * FROM crm_contacts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY crm_contact_id, start_at ORDER BY store DESC) = 1
),
account_versions AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY account_id, start_at ORDER BY store DESC) = 1
)
SELECT crm_contact_id, c.start_at AS contact_start, a.start_at AS account_start, account_id,
    greatest(c.start_at, a.start_at) AS valid_from, least(c.end_at, a.end_at) AS valid_to,
    rep_crd, funds_available, territory
FROM contact_versions c JOIN account_versions a USING (account_id)
WHERE valid_to IS NULL OR valid_from < valid_to
