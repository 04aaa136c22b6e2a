-- The exact daily and 30-day reach, which the estimates must come close to.
WITH records AS (
    SELECT * FROM marketing_extracts
    QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY updated_at DESC, synced_at DESC) = 1
),
addressed AS (
    SELECT *, CASE WHEN contains(recipient, '@') THEN lower(trim(recipient, ' ')) END AS address FROM records
),
mail_events AS (
    SELECT event_type, (occurred_at AT TIME ZONE 'UTC')::DATE AS event_day, address
    FROM addressed
    WHERE object_name = 'email_events' AND event_type IN ('SENT', 'OPEN', 'CLICK')
        AND address IS NOT NULL AND occurred_at IS NOT NULL
),
daily AS (
    SELECT event_type, event_day, count(*) AS event_count, count(DISTINCT address) AS daily_reach
    FROM mail_events GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT address) FROM mail_events recent
    WHERE recent.event_type = daily.event_type AND recent.event_day BETWEEN daily.event_day - 29 AND daily.event_day
) AS reach_30d
FROM daily
