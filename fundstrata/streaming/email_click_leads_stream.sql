-- The leads once all syncs have arrived.
WITH records AS (
    SELECT * FROM marketing_extracts
    QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY updated_at DESC, synced_at DESC) = 1
),
addressed AS (
    SELECT *, CASE WHEN contains(recipient, '@') THEN lower(trim(recipient, ' ')) END AS address FROM records
),
leads AS (
    SELECT campaign_id, address AS recipient, count(*) AS clicks,
        min(occurred_at) AS first_click, max(occurred_at) AS last_click
    FROM addressed
    WHERE object_name = 'email_events' AND event_type = 'CLICK'
        AND address IS NOT NULL AND campaign_id IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY campaign_id, address
)
SELECT *, (
    SELECT min(crm_contact_id) FROM crm_contacts
    WHERE store = 'live' AND end_at IS NULL AND lower(trim(email, ' ')) = recipient
) AS crm_contact_id
FROM leads
