-- Who entered or left the top sales quintile of the campaign's segment.
WITH scored AS (
    SELECT as_of_date, contact_id,
        6 - ntile(5) OVER (PARTITION BY as_of_date ORDER BY sales_rank_12mo, rank_aum, contact_id) AS score
    FROM advisor_vehicle
    WHERE asset_class = 'Real Estate' AND vehicle_wrapper = 'DST 1031 - Opportunity Zone Fund'
        AND as_of_date IS NOT NULL
),
best AS (
    SELECT as_of_date, contact_id, max(score)::INT AS score FROM scored WHERE contact_id IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS previous
    FROM (SELECT DISTINCT as_of_date FROM scored)
    QUALIFY previous IS NOT NULL
)
SELECT as_of_date, contact_id, from_quintile, to_quintile, if(to_quintile = 5, 'entered', 'left') AS change
FROM (SELECT steps.as_of_date, contact_id, score AS from_quintile FROM steps JOIN best ON best.as_of_date = previous)
FULL JOIN (SELECT as_of_date, contact_id, score AS to_quintile FROM steps JOIN best USING (as_of_date))
    USING (as_of_date, contact_id)
WHERE 5 IN (from_quintile, to_quintile) AND from_quintile IS DISTINCT FROM to_quintile
