-- Every current account's ultimate parent, found by walking down from the roots.
WITH RECURSIVE accounts AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_at DESC) = 1
),
descent AS (
    SELECT account_id, account_id AS root_account_id, 0 AS depth
    FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT accounts.account_id, root_account_id, depth + 1
    FROM descent JOIN accounts ON accounts.parent_id = descent.account_id
)
SELECT account_id, root_account_id, depth, depth IS NULL AS cyclic
FROM accounts LEFT JOIN descent USING (account_id)
