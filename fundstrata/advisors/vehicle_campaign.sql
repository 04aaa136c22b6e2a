-- The latest month of the product mart. Nulls sort last by default.
WITH listed AS (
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
    FROM advisor_vehicle
    WHERE as_of_date = (SELECT max(as_of_date) FROM advisor_vehicle)
        AND asset_class = 'Real Estate' AND vehicle_wrapper = 'DST 1031 - Opportunity Zone Fund'
)
SELECT *, (6 - ntile(5) OVER best_first)::INT AS oz_quintile
FROM listed
WINDOW best_first AS (
    ORDER BY sales_rank_12mo, rank_aum,
        contact_id, as_of_date, asset_class, aum, aum_score, crd_number, last_purchase, last_red,
        max_purchase, max_red, new_manager, rank_aum, reds_12mo, reds_frequency, reds_rank_12mo,
        reds_rank_180day, reds_rank_90day, reds_score_12mo, reds_score_180day, reds_score_90day, sales_12mo,
        sales_frequency, sales_growth_yr, sales_momentum_score, sales_rank_12mo, sales_rank_180day,
        sales_rank_90day, sales_score_12mo, sales_score_180day, sales_score_90day, vehicle_wrapper)
