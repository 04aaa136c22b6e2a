-- The advisors with several rows in the advisor mart, found by making the mart's joins.
WITH chosen AS (
    SELECT DISTINCT ON (firm_crd) *
    FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL AND firm_crd IS NOT NULL
    ORDER BY last_modified_date DESC, account_id, start_at DESC
),
firms AS (
    SELECT try_cast(regexp_extract(firm_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS firm_crd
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
    SELECT as_of_date, crd_number FROM advisor_vehicle
    WHERE asset_class = 'Real Estate' AND vehicle_wrapper = 'DST 1031 - Opportunity Zone Fund'
),
advisors AS (
    SELECT *, count(*) OVER (PARTITION BY contact_id) AS copies
    FROM advisor_overall
    WHERE as_of_date = (SELECT max(as_of_date) FROM advisor_vehicle) AND contact_id IS NOT NULL
        AND NOT starts_with(coalesce(contact_name, ''), 'House')
)
SELECT contact_id, count(*) AS mart_rows, max(copies) AS extract_rows, coalesce(max(f), 0) AS firm_rows,
    coalesce(max(c), 0) AS contact_rows, coalesce(max(p), 0) AS product_rows
FROM advisors
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY firm_crd) AS f FROM firms) USING (firm_crd)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY crd_number) AS c FROM people) USING (crd_number)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY as_of_date, crd_number) AS p FROM products)
    USING (as_of_date, crd_number)
GROUP BY contact_id
HAVING mart_rows > 1
