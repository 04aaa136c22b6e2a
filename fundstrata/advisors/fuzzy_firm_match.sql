-- All similar pairs of a vendor's firm name and a CRM account, from every shared trigram.
WITH accounts AS (
    SELECT * FROM crm_accounts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_at DESC) = 1
),
reduced AS (
    SELECT name, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS letters
    FROM (SELECT firm_name AS name FROM advisor_overall UNION SELECT account_name FROM accounts)
),
gram_sets AS (
    SELECT name, list_distinct([letters[start:start + 2] FOR start IN range(1, length(letters) - 1)]) AS gram_set
    FROM reduced
),
grams AS (
    SELECT name, len(gram_set) AS size, unnest(gram_set) AS gram FROM gram_sets
)
SELECT firm_name, account_id, account_name, count(*) / (mine.size + theirs.size - count(*)) AS similarity
FROM (SELECT DISTINCT firm_name FROM advisor_overall)
JOIN grams mine ON mine.name = firm_name
JOIN grams theirs ON theirs.gram = mine.gram
JOIN accounts ON account_name = theirs.name
GROUP BY firm_name, account_id, account_name, mine.size, theirs.size
HAVING similarity >= 0.7
