-- How advisors move between asset quintiles.
WITH ranks AS (
    SELECT as_of_date, contact_id, min(rank_aum) AS best
    FROM advisor_overall
    WHERE contact_id IS NOT NULL AND as_of_date <= (SELECT max(as_of_date) FROM advisor_vehicle)
        AND NOT starts_with(coalesce(contact_name, ''), 'House')
    GROUP BY ALL
),
scored AS (
    SELECT as_of_date, contact_id,
        if(best IS NULL, 0, 6 - ntile(5) OVER (PARTITION BY as_of_date, best IS NULL ORDER BY best, contact_id))::INT
            AS score
    FROM ranks
),
steps AS (
    SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS previous
    FROM (SELECT DISTINCT as_of_date FROM ranks)
    QUALIFY previous IS NOT NULL
)
SELECT as_of_date, from_quintile, to_quintile, count(*) AS advisors
FROM (SELECT steps.as_of_date, contact_id, score AS from_quintile
    FROM steps JOIN scored ON scored.as_of_date = previous)
FULL JOIN (SELECT as_of_date, contact_id, score AS to_quintile FROM steps JOIN scored USING (as_of_date))
    USING (as_of_date, contact_id)
GROUP BY ALL
