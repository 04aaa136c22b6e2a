-- Our funds' share of each advisor's sales over the last year.
WITH investments AS (
    SELECT * FROM crm_investment_extracts
    QUALIFY row_number() OVER (PARTITION BY investment_id ORDER BY system_modstamp DESC, extracted_at DESC) = 1
        AND NOT is_deleted
),
contacts AS (
    SELECT * FROM crm_contacts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY crm_contact_id ORDER BY start_at DESC) = 1
),
market AS (
    SELECT crd_number, max(sales_12mo) AS market_sales
    FROM advisor_overall
    WHERE as_of_date = (SELECT max(as_of_date) FROM advisor_vehicle) AND crd_number IS NOT NULL
    GROUP BY crd_number
),
placed AS (
    SELECT investment_id, original_capital,
        try_cast(regexp_extract(rep_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS crd_number
    FROM investments JOIN contacts ON crm_contact_id = rep_contact_id
    WHERE (SELECT max(as_of_date) FROM advisor_vehicle) - deposit_date BETWEEN 0 AND 364
)
SELECT crd_number, market_sales, count(investment_id) AS tickets,
    coalesce(sum(original_capital), 0)::DECIMAL(28, 2) AS own_sales,
    CASE WHEN market_sales > 0 THEN own_sales::DOUBLE / market_sales END AS own_share
FROM market LEFT JOIN placed USING (crd_number)
GROUP BY crd_number, market_sales
