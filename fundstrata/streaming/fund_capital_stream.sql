-- The capital raised per fund and month once all pulls have arrived.
WITH investments AS (
    SELECT * FROM crm_investment_extracts
    QUALIFY row_number() OVER (PARTITION BY investment_id ORDER BY system_modstamp DESC, extracted_at DESC) = 1
        AND NOT is_deleted
)
SELECT fund_name, date_trunc('month', deposit_date)::DATE AS deposit_month, count(*) AS investments,
    coalesce(sum(original_capital), 0)::DECIMAL(28, 2) AS original_capital,
    coalesce(sum(current_capital), 0)::DECIMAL(28, 2) AS current_capital
FROM investments
GROUP BY ALL
