-- Sales quintiles within every month and product segment.
SELECT as_of_date, asset_class, vehicle_wrapper, contact_id, sales_rank_12mo, rank_aum,
    (6 - ntile(5) OVER best_first)::INT AS quintile
FROM advisor_vehicle
WHERE as_of_date IS NOT NULL AND asset_class IS NOT NULL AND vehicle_wrapper IS NOT NULL
WINDOW best_first AS (
    PARTITION BY as_of_date, asset_class, vehicle_wrapper
    ORDER BY sales_rank_12mo NULLS LAST, rank_aum NULLS LAST, contact_id NULLS LAST)
