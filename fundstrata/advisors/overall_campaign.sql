-- The latest month of the advisor mart. Nulls sort last by default.
WITH chosen AS (
    SELECT DISTINCT ON (firm_crd) *
    FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL AND firm_crd IS NOT NULL
    ORDER BY last_modified_date DESC, account_id, start_at DESC
),
firms AS (
    SELECT try_cast(regexp_extract(firm_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS firm_crd, funds_available,
        total_fund_commitments_mn::DECIMAL(19, 2) AS firm_total_commitments_mn, last_activity AS firm_last_activity,
        last_appointment_date AS firm_last_appointment, type_name AS institution_type
    FROM chosen LEFT JOIN crm_record_types USING (record_type_id)
),
identities AS (
    SELECT rep_crd AS crd_number,
        first(contact_id_18digit ORDER BY last_modified_date DESC, contact_id_18digit NULLS LAST) AS contact_id_18digit
    FROM crm_contacts
    WHERE store = 'live' AND end_at IS NULL AND rep_crd IS NOT NULL AND account_id IN (
        SELECT account_id FROM crm_accounts
        WHERE store = 'live' AND end_at IS NULL
            AND (contains(funds_available, 'OZ') OR contains(funds_available, 'All Funds')))
    GROUP BY rep_crd
),
people AS (
    SELECT try_cast(regexp_extract(crd_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS crd_number, contact_id_18digit
    FROM identities
),
products AS (
    SELECT as_of_date, crd_number, asset_class, vehicle_wrapper, coalesce(sales_rank_12mo, 0) AS oz_sales_rank_12mo
    FROM advisor_vehicle
    WHERE asset_class = 'Real Estate' AND vehicle_wrapper = 'DST 1031 - Opportunity Zone Fund'
),
advisors AS (
    SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(last_purchase, ' *\d{4}(-\d\d?(-\d\d?([ T].*)?)?)? *')
                THEN try_strptime(regexp_extract(last_purchase, '[0-9-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])
            WHEN regexp_full_match(last_purchase, '\d\d?/\d\d?/\d{4}') THEN try_strptime(last_purchase, '%m/%d/%Y')
        END::DATE AS last_purchase,
        CASE
            WHEN regexp_full_match(last_red, ' *\d{4}(-\d\d?(-\d\d?([ T].*)?)?)? *')
                THEN try_strptime(regexp_extract(last_red, '[0-9-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])
            WHEN regexp_full_match(last_red, '\d\d?/\d\d?/\d{4}') THEN try_strptime(last_red, '%m/%d/%Y')
        END::DATE AS last_red)
    FROM advisor_overall
    WHERE as_of_date = (SELECT max(as_of_date) FROM advisor_vehicle)
        AND NOT starts_with(coalesce(contact_name, ''), 'House')
),
enriched AS (
    SELECT *, NULL::VARCHAR AS id_formula, if(rank_aum IS NULL, '', 'Y') AS alt_user,
        coalesce(funds_available <> '#N/A' AND rank_aum IS NOT NULL, false) AS by_assets
    FROM advisors
    LEFT JOIN firms USING (firm_crd)
    LEFT JOIN people USING (crd_number)
    LEFT JOIN products USING (as_of_date, crd_number)
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY
        contact_id, address_line_1, address_line_2, alt_user, as_of_date, asset_class, aum, aum_score,
        channel_name, city, contact_id_18digit, contact_name, crd_number, email_address, firm_crd, firm_id,
        firm_last_activity, firm_last_appointment, firm_name, firm_total_commitments_mn, funds_available,
        id_formula, institution_type, last_purchase, last_red, max_purchase, max_red, new_manager, office_id,
        office_phone, oz_sales_rank_12mo, qualified_investor, rank_aum, reds_12mo, reds_frequency,
        reds_rank_12mo, reds_rank_180day, reds_rank_90day, reds_score_12mo, reds_score_180day, reds_score_90day,
        relationship, rep_type, sales_12mo, sales_frequency, sales_growth_yr, sales_momentum_score,
        sales_rank_12mo, sales_rank_180day, sales_rank_90day, sales_score_12mo, sales_score_180day,
        sales_score_90day, state_code, territory_name, vehicle_wrapper, zip) AS tie
    FROM enriched
),
scored AS (
    SELECT *,
        if(by_assets, 6 - ntile(5) OVER (PARTITION BY by_assets ORDER BY rank_aum, tie), NULL)::INT
            AS overall_alt_quintile,
        if(asset_class IS NULL, NULL, 6 - ntile(5) OVER (PARTITION BY asset_class ORDER BY oz_sales_rank_12mo, tie))
            ::INT AS oz_quintile
    FROM numbered
)
SELECT
    crd_number, contact_id, firm_crd, as_of_date, firm_id, office_id, id_formula, contact_id_18digit,
    firm_name, funds_available, firm_total_commitments_mn, firm_last_activity, firm_last_appointment,
    institution_type, channel_name, territory_name, rep_type, contact_name, email_address, office_phone,
    address_line_1, address_line_2, city, state_code, zip, relationship, sales_rank_90day,
    sales_score_90day, sales_rank_180day, sales_score_180day, sales_rank_12mo, sales_score_12mo, sales_12mo,
    sales_frequency, last_purchase, max_purchase, new_manager, qualified_investor, rank_aum, alt_user,
    aum_score, overall_alt_quintile, aum, reds_rank_90day, reds_score_90day, reds_rank_180day,
    reds_score_180day, reds_rank_12mo, reds_score_12mo, reds_12mo, reds_frequency, last_red, max_red,
    sales_growth_yr, sales_momentum_score, asset_class, vehicle_wrapper, oz_sales_rank_12mo, oz_quintile
FROM scored
