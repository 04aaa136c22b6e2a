-- The advisors who changed firms.
WITH selling AS (
    SELECT try_cast(regexp_extract(firm_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS crd
    FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL AND crd IS NOT NULL
        AND (contains(funds_available, 'OZ') OR contains(funds_available, 'All Funds'))
),
seen AS (
    SELECT contact_id, as_of_date, max(firm_crd) AS firm_crd, max(aum) AS aum
    FROM advisor_overall
    WHERE contact_id IS NOT NULL AND as_of_date IS NOT NULL AND firm_crd IS NOT NULL
    GROUP BY ALL
)
SELECT later.contact_id, later.as_of_date, earlier.as_of_date AS previous_date,
    earlier.firm_crd AS from_firm_crd, later.firm_crd AS to_firm_crd, later.aum,
    earlier.firm_crd IN (SELECT crd FROM selling) AS from_eligible,
    later.firm_crd IN (SELECT crd FROM selling) AS to_eligible
FROM seen later
ASOF JOIN seen earlier ON earlier.contact_id = later.contact_id AND earlier.as_of_date < later.as_of_date
WHERE earlier.firm_crd <> later.firm_crd
