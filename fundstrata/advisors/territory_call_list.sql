-- The five best prospects of each territory.
WITH selling AS (
    SELECT try_cast(regexp_extract(firm_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS crd
    FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL AND crd IS NOT NULL
        AND (contains(funds_available, 'OZ') OR contains(funds_available, 'All Funds'))
),
holders AS (
    SELECT as_of_date, contact_id FROM advisor_vehicle
    WHERE asset_class = 'Real Estate' AND vehicle_wrapper = 'DST 1031 - Opportunity Zone Fund'
),
prospects AS (
    SELECT territory_name, contact_id, min(rank_aum) AS rank_aum, max(aum) AS aum
    FROM advisor_overall ANTI JOIN holders USING (as_of_date, contact_id)
    WHERE as_of_date = (SELECT max(as_of_date) FROM advisor_vehicle)
        AND contact_id IS NOT NULL AND territory_name IS NOT NULL AND rank_aum IS NOT NULL
        AND NOT starts_with(coalesce(contact_name, ''), 'House') AND firm_crd IN (SELECT crd FROM selling)
    GROUP BY ALL
)
SELECT territory_name, row_number() OVER (PARTITION BY territory_name ORDER BY rank_aum, contact_id)::INT AS call_order,
    contact_id, rank_aum, aum
FROM prospects
QUALIFY call_order <= 5
