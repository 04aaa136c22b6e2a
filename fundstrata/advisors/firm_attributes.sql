-- The latest month of the firm mart.
WITH chosen AS (
    SELECT DISTINCT ON (firm_crd) *
    FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL AND firm_crd IS NOT NULL
    ORDER BY last_modified_date DESC, account_id, start_at DESC
)
SELECT firm_crd, account_name AS institution_name, type_name AS institution_record_type,
    institution_id_18digit, funds_available,
    coalesce(try_cast(total_assets_mil::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, total_assets_mil)
        AS total_assets_mil,
    total_fund_commitments_mn::DECIMAL(19, 2) AS total_fund_commitments_mn, last_activity, last_appointment_date,
    owner_id AS lead_owner, internal_coverage AS support,
    coalesce(try_cast(aum_mil::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, aum_mil)
        AS aum_mil,
    lead_management, relationship_status, likelihood_of_reinvestment, billing_city AS business_city,
    billing_state AS business_state_province, billing_country AS business_country, phone, feed_firm_id,
    parent_id AS parent_institution, sub_region, territory,
    (SELECT max(as_of_date) FROM advisor_vehicle) AS as_of_date
FROM chosen LEFT JOIN crm_record_types USING (record_type_id)
