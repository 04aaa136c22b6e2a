-- Which advisor addresses may be mailed.
WITH records AS (
    SELECT * FROM marketing_extracts
    QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY updated_at DESC, synced_at DESC) = 1
),
addressed AS (
    SELECT *, CASE WHEN contains(recipient, '@') THEN lower(trim(recipient, ' ')) END AS address FROM records
),
audience AS (
    SELECT lower(trim(email_address, ' ')) AS email_address, min(contact_id) AS contact_id
    FROM advisor_overall
    WHERE as_of_date = (SELECT max(as_of_date) FROM advisor_vehicle) AND contains(email_address, '@')
        AND NOT starts_with(coalesce(contact_name, ''), 'House')
    GROUP BY 1
)
SELECT email_address, contact_id,
    CASE
        WHEN email_address IN (
            SELECT lower(trim(email, ' ')) FROM crm_contacts
            WHERE store = 'live' AND end_at IS NULL AND has_opted_out_of_email) THEN 'opted_out'
        WHEN (
            SELECT event_type FROM addressed
            WHERE object_name = 'email_subscription_change' AND address = email_address
            ORDER BY occurred_at DESC NULLS LAST, record_id DESC LIMIT 1) = 'UNSUBSCRIBED' THEN 'unsubscribed'
        WHEN email_address IN (
            SELECT address FROM addressed WHERE object_name = 'email_events' AND event_type = 'BOUNCE') THEN 'bounced'
        ELSE 'mailable'
    END AS verdict
FROM audience
