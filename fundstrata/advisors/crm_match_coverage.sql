-- How well advisors match the CRM by CRD.
WITH firms AS (
    SELECT try_cast(regexp_extract(firm_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS firm_crd,
        count(DISTINCT account_id) AS accounts
    FROM crm_accounts WHERE store = 'live' AND end_at IS NULL GROUP BY 1
),
people AS (
    SELECT try_cast(regexp_extract(rep_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS crd_number,
        count(DISTINCT crm_contact_id) AS contacts
    FROM crm_contacts WHERE store = 'live' AND end_at IS NULL GROUP BY 1
)
SELECT as_of_date, channel_name, count(*) AS advisor_rows, count(*) - count(crd_number) AS without_crd,
    count(*) FILTER (accounts >= 1) AS firm_matched, count(*) FILTER (accounts >= 2) AS firm_ambiguous,
    count(*) FILTER (contacts >= 1) AS contact_matched, count(*) FILTER (contacts >= 2) AS contact_ambiguous
FROM advisor_overall LEFT JOIN firms USING (firm_crd) LEFT JOIN people USING (crd_number)
GROUP BY ALL
