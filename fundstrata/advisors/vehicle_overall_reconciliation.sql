-- Where the two advisor extracts disagree about assets.
WITH overall AS (
    SELECT as_of_date, contact_id, count(*) AS n, sum(aum) AS aum
    FROM (SELECT DISTINCT * FROM advisor_overall) GROUP BY ALL
),
vehicle AS (
    SELECT as_of_date, contact_id, count(*) AS n, sum(aum) AS aum
    FROM (SELECT DISTINCT * FROM advisor_vehicle) GROUP BY ALL
),
compared AS (
    SELECT as_of_date, contact_id, coalesce(overall.n, 0) AS overall_rows, coalesce(vehicle.n, 0) AS vehicle_rows,
        coalesce(overall.aum, 0) AS overall_aum, coalesce(vehicle.aum, 0) AS vehicle_aum
    FROM overall FULL JOIN vehicle USING (as_of_date, contact_id)
)
SELECT as_of_date, contact_id,
    CASE
        WHEN overall_rows = 0 THEN 'no_overall'
        WHEN overall_rows > 1 THEN 'several_overall'
        WHEN vehicle_rows = 0 AND overall_aum > 0 THEN 'no_vehicle'
        WHEN abs(overall_aum - vehicle_aum) > 1 THEN 'mismatch'
    END AS problem,
    overall_rows, vehicle_rows, overall_aum, vehicle_aum
FROM compared
WHERE as_of_date IS NOT NULL AND contact_id IS NOT NULL AND problem IS NOT NULL
