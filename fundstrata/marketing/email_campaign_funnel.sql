-- Each campaign's funnel, spend and budget.
WITH records AS (
    SELECT * FROM marketing_extracts
    QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY updated_at DESC, synced_at DESC) = 1
),
addressed AS (
    SELECT *, CASE WHEN contains(recipient, '@') THEN lower(trim(recipient, ' ')) END AS address FROM records
)
SELECT campaign_id,
    count(DISTINCT address) FILTER (object_name = 'email_events' AND event_type = 'SENT') AS sent,
    count(DISTINCT address) FILTER (object_name = 'email_events' AND event_type = 'DELIVERED') AS delivered,
    count(DISTINCT address) FILTER (object_name = 'email_events' AND event_type = 'BOUNCE') AS bounced,
    count(DISTINCT address) FILTER (object_name = 'email_events' AND event_type = 'OPEN') AS opened,
    count(DISTINCT address) FILTER (object_name = 'email_events' AND event_type = 'CLICK') AS clicked,
    count(DISTINCT address) FILTER (object_name = 'form_submissions') AS submitted,
    coalesce(sum(amount) FILTER (object_name = 'marketing_campaign_spend'), 0)::DECIMAL(28, 2) AS spend,
    coalesce(sum(amount) FILTER (object_name = 'marketing_campaign_budget'), 0)::DECIMAL(28, 2) AS budget,
    clicked / nullif(delivered, 0) AS click_rate
FROM addressed
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
