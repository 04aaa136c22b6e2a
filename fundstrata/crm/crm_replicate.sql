-- The version history of investments.
WITH winners AS (
    SELECT * FROM crm_investment_extracts
    QUALIFY row_number() OVER (PARTITION BY investment_id, system_modstamp ORDER BY extracted_at DESC) = 1
)
SELECT investment_id, rep_contact_id, account_id, fund_name, deposit_date, original_capital, current_capital,
    current_units, submission_method, notes, system_modstamp AS start_at,
    lead(system_modstamp) OVER (PARTITION BY investment_id ORDER BY system_modstamp) AS end_at
FROM winners
QUALIFY NOT is_deleted
