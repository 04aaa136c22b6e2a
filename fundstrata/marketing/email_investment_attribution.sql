-- The last mail engaged with in the 30 days before each investment.
WITH records AS (
    SELECT * FROM marketing_extracts
    QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY updated_at DESC, synced_at DESC) = 1
),
addressed AS (
    SELECT *, CASE WHEN contains(recipient, '@') THEN lower(trim(recipient, ' ')) END AS address FROM records
),
investments AS (
    SELECT * FROM crm_investment_extracts
    QUALIFY row_number() OVER (PARTITION BY investment_id ORDER BY system_modstamp DESC, extracted_at DESC) = 1
        AND NOT is_deleted
),
contacts AS (
    SELECT * FROM crm_contacts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY crm_contact_id ORDER BY start_at DESC) = 1
),
engaged AS (
    SELECT * FROM addressed
    WHERE object_name = 'email_events' AND event_type IN ('OPEN', 'CLICK') AND campaign_id IS NOT NULL
),
deposits AS (
    SELECT investment_id, original_capital, lower(trim(email, ' ')) AS address,
        (deposit_date)::TIMESTAMP AT TIME ZONE 'UTC' AS moment
    FROM investments LEFT JOIN contacts ON crm_contact_id = rep_contact_id
)
SELECT investment_id, original_capital, campaign_id, event_type AS touch_type, occurred_at AS touched_at,
    count(record_id) OVER (PARTITION BY investment_id) AS touches
FROM deposits LEFT JOIN engaged
    ON engaged.address = deposits.address AND occurred_at >= moment - INTERVAL 720 HOURS AND occurred_at < moment
QUALIFY row_number() OVER (PARTITION BY investment_id ORDER BY occurred_at DESC, record_id DESC) = 1
