-- Each current account's family totals, from the full list of its members.
WITH RECURSIVE accounts AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_at DESC) = 1
),
contacts AS (
    SELECT * FROM crm_contacts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY crm_contact_id ORDER BY start_at DESC) = 1
),
kin AS (
    SELECT account_id AS head, account_id AS member FROM accounts
    UNION
    SELECT head, account_id FROM kin JOIN accounts ON parent_id = member
)
SELECT head AS account_id, count(*) AS family_accounts,
    coalesce(sum(total_fund_commitments_mn), 0)::DECIMAL(29, 4) AS family_commitments_mn,
    coalesce(sum(staff), 0)::BIGINT AS family_contacts
FROM kin
JOIN accounts ON accounts.account_id = member
LEFT JOIN (SELECT account_id AS employer, count(*) AS staff FROM contacts GROUP BY ALL) ON employer = member
GROUP BY head
