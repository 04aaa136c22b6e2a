-- Whether each investment's firm could sell its fund on the day of the deposit.
WITH investments AS (
    SELECT DISTINCT ON (investment_id) * FROM crm_investment_extracts ORDER BY system_modstamp DESC, extracted_at DESC
),
agreements AS (
    SELECT record_id, fund_availability__account_id AS account_id, fund_availability__fund_name AS fund_name,
        fund_availability__available_date AS since, fund_availability__unavailable_date AS until,
        fund_availability__is_available AS is_available
    FROM crm_pull_others
    WHERE object_name = 'fund_availability'
    WINDOW newest_first AS (PARTITION BY record_id ORDER BY system_modstamp DESC, extracted_at DESC, pull_id DESC)
    QUALIFY row_number() OVER newest_first = 1 AND fund_availability__is_deleted IS NOT TRUE
),
compared AS (
    SELECT investment_id, account_id, fund_name, deposit_date, original_capital, count(record_id) AS known,
        min(record_id) FILTER (
            coalesce(since, deposit_date) <= deposit_date AND if(until IS NULL, is_available, deposit_date < until)
        ) AS agreement_id
    FROM investments LEFT JOIN agreements USING (account_id, fund_name)
    WHERE NOT is_deleted
    GROUP BY ALL
)
SELECT * EXCLUDE (known, agreement_id),
    CASE
        WHEN account_id IS NULL OR fund_name IS NULL OR deposit_date IS NULL THEN 'incomplete'
        WHEN agreement_id IS NOT NULL THEN 'covered'
        WHEN known > 0 THEN 'not_available'
        ELSE 'no_agreement'
    END AS verdict,
    agreement_id
FROM compared
