-- The nearest known investor of every investor.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT deal_id, investor_id
    FROM deal_changes
    WHERE deal_id IS NOT NULL AND investor_id IS NOT NULL AND NOT coalesce(upper(change_action) = 'DELETED', false)
),
reached (investor_id, hops, via_investor_id) USING KEY (investor_id) AS (
    SELECT DISTINCT investor_id, 0, investor_id
    FROM members
    WHERE investor_id IN (SELECT feed_firm_id FROM crm_accounts WHERE store = 'live' AND end_at IS NULL)
    UNION ALL
    SELECT far.investor_id, min(reached.hops) + 1, min(reached.via_investor_id)
    FROM reached
    JOIN members near ON near.investor_id = reached.investor_id
    JOIN members far ON far.deal_id = near.deal_id
    WHERE far.investor_id NOT IN (SELECT investor_id FROM recurring.reached)
    GROUP BY far.investor_id
)
SELECT investor_id, hops, via_investor_id
FROM (SELECT DISTINCT investor_id FROM members) LEFT JOIN reached USING (investor_id)
