-- Every opportunity's state at both ends of every month, added up for the firms that hold it at either.
WITH pulls AS (
    SELECT record_id, system_modstamp, extracted_at, pull_id,
        date_trunc('month', system_modstamp AT TIME ZONE 'UTC')::DATE AS changed_in,
        {
            held: opportunity__is_deleted IS NOT TRUE,
            firm: opportunity__account_id,
            amount: coalesce(opportunity__amount, 0)
        } AS state
    FROM crm_pull_others
    WHERE object_name = 'opportunity'
),
ends AS (
    SELECT month_start,
        last(state ORDER BY system_modstamp, extracted_at, pull_id) FILTER (changed_in < month_start) AS opening,
        last(state ORDER BY system_modstamp, extracted_at, pull_id) AS closing
    FROM (SELECT DISTINCT changed_in AS month_start FROM pulls) JOIN pulls ON changed_in <= month_start
    GROUP BY month_start, record_id
),
sides AS (
    SELECT month_start, opening.firm AS account_id, opening.amount AS before, 0 AS after, closing AS other
    FROM ends WHERE opening.held
    UNION ALL
    SELECT month_start, closing.firm, 0, closing.amount, opening FROM ends WHERE closing.held
),
placed AS (
    SELECT *, CASE WHEN other.held IS NOT TRUE THEN 'absent'
                   WHEN other.firm IS DISTINCT FROM account_id THEN 'elsewhere' ELSE 'here' END AS otherwise
    FROM sides
)
SELECT month_start, account_id, sum(before)::DECIMAL(28, 2) AS opening_amount,
    sum(if(otherwise = 'absent', after, 0))::DECIMAL(28, 2) AS added,
    sum(if(otherwise = 'elsewhere', after, 0))::DECIMAL(28, 2) AS moved_in,
    sum(if(otherwise = 'here', after - before, 0))::DECIMAL(28, 2) AS revised,
    sum(if(otherwise = 'elsewhere', before, 0))::DECIMAL(28, 2) AS moved_out,
    sum(if(otherwise = 'absent', before, 0))::DECIMAL(28, 2) AS removed,
    sum(after)::DECIMAL(28, 2) AS closing_amount
FROM placed
GROUP BY month_start, account_id
