-- One CRM contact per advisor CRD.
SELECT rep_crd AS crd_number,
    first(contact_id_18digit ORDER BY last_modified_date DESC, contact_id_18digit NULLS LAST) AS contact_id_18digit
FROM crm_contacts
WHERE store = 'live' AND end_at IS NULL AND rep_crd IS NOT NULL AND account_id IN (
    SELECT account_id FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL
        AND (contains(funds_available, 'OZ') OR contains(funds_available, 'All Funds')))
GROUP BY rep_crd
