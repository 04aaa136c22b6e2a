-- Where each contact version lies after those closed before April 2025 are archived.
WITH placed AS (
    SELECT *, CASE WHEN end_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 'archive' ELSE store END AS destination
    FROM crm_contacts
    WHERE store = 'live' OR (store = 'archive' AND end_at IS NOT NULL)
)
SELECT destination AS store, crm_contact_id, start_at, end_at, account_id, rep_crd, email
FROM placed
QUALIFY row_number() OVER (PARTITION BY destination, crm_contact_id, start_at ORDER BY placed.store DESC) = 1
