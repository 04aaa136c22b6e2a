-- The latest state of every marketing record.
WITH records AS (
    SELECT * FROM marketing_extracts
    QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY updated_at DESC, synced_at DESC) = 1
)
SELECT object_name, * EXCLUDE (object_name) FROM records
