-- The ordered work list of requests.
WITH checked AS (
    SELECT *,
        concat_ws(', ',
            CASE WHEN coalesce(endpoint_url, '') = '' THEN 'endpoint_url' END,
            CASE WHEN coalesce(api_domain, '') = '' THEN 'api_domain' END,
            CASE WHEN coalesce(target_table, '') = '' THEN 'target_table' END,
            CASE WHEN coalesce(api_version_used, 0) = 0 THEN 'api_version_used' END) AS missing
    FROM endpoint_registry
    WHERE is_active
)
SELECT source_system, api_name, endpoint_url, api_domain, target_table, api_version_used, is_incremental,
    CASE WHEN missing = '' THEN 'READY' ELSE 'SKIPPED' END AS plan_status,
    'Missing required fields: ' || nullif(missing, '') AS skip_reason,
    CASE WHEN missing = '' THEN 'https://feed.example' || endpoint_url END AS request_url,
    CASE WHEN missing = '' AND is_incremental THEN nullif(last_watermark_value, 0) END AS date_param,
    CASE WHEN missing = '' THEN api_domain || '/' || target_table END AS landing_folder
FROM checked
ORDER BY api_domain NULLS FIRST, target_table NULLS FIRST
