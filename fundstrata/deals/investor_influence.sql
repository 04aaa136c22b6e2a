-- Each investor's centrality after twenty steps.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT deal_id, investor_id
    FROM deal_changes
    WHERE deal_id IS NOT NULL AND investor_id IS NOT NULL AND NOT coalesce(upper(change_action) = 'DELETED', false)
),
investors AS (
    SELECT investor_id, count(*) AS deals, count(*) OVER () AS total FROM members GROUP BY investor_id
),
scores AS (
    SELECT 0 AS step, investor_id, deals, total, 1::DOUBLE / total AS influence FROM investors
    UNION ALL
    SELECT step + 1, investor_id, deals, total, 0.15::DOUBLE / total + 0.85 * sum(received)
    FROM (
        SELECT *, avg(influence / deals) OVER (PARTITION BY deal_id) AS received
        FROM scores JOIN members USING (investor_id)
        WHERE step < 20
    )
    GROUP BY step, investor_id, deals, total
)
SELECT investor_id, deals, influence FROM scores WHERE step = 20
