-- Each active endpoint's load group, history mode, keys and key rules.
WITH grouped AS (
    SELECT *, [trim(name, ' ') FOR name IN string_split(primary_key_columns, ',')] AS key_names,
        CASE
        WHEN api_domain = 'deals' THEN 'deals'
        WHEN api_domain IN ('funds', 'fund_managers', 'fund_performance', 'fund_service_providers') THEN 'funds'
        WHEN api_domain IN ('investors', 'news_feeds', 'service_provider_contacts', 'dry_powder',
            'investment_consultants', 'benchmarks', 'transaction_service_providers') THEN 'others'
        END AS load_group
    FROM endpoint_registry
    WHERE is_active
)
SELECT source_system, api_name, endpoint_url, target_table, load_group,
    CASE
        WHEN load_group IS NULL THEN 'none'
        WHEN key_names IS NULL OR is_incremental IS NULL THEN 'bronze_only'
        WHEN is_incremental THEN 'changes'
        ELSE 'snapshots'
    END AS route,
    array_to_string(key_names, '|') AS key_columns,
    CASE WHEN route = 'changes'
        THEN array_to_string([replace(lower(name), ' ', '_') || '_not_null' FOR name IN key_names], '|')
    END AS key_rules
FROM grouped
