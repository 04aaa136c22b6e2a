-- The objects of a warehouse that was just set up around the account, contact and record type replicas.
WITH replicas (name, column_count, distinct_rows) AS (
    SELECT 'account', (SELECT count(*) - 1 FROM (DESCRIBE crm_accounts)), count(*)
    FROM (SELECT DISTINCT * FROM crm_accounts WHERE store = 'live')
    UNION ALL
    SELECT 'contact', (SELECT count(*) - 1 FROM (DESCRIBE crm_contacts)), count(*)
    FROM (SELECT DISTINCT * FROM crm_contacts WHERE store = 'live')
    UNION ALL
    SELECT 'recordtype', (SELECT count(*) FROM (DESCRIBE crm_record_types)), count(*)
    FROM (SELECT DISTINCT * FROM crm_record_types)
),
objects (object_name, object_kind, column_count, row_count) AS (
    SELECT 'registry', 'table', 11, count(*) FROM endpoint_registry
    UNION ALL
    VALUES ('audit_log', 'table', 8, 0), ('firm_attributes', 'table', 25, 0),
        ('campaign_vehicle', 'table', 33, 0), ('campaign_overall', 'table', 60, 0)
    UNION ALL
    SELECT name || '_history', 'table', column_count, 0 FROM replicas
    UNION ALL
    SELECT name || '_all', 'view', column_count, distinct_rows FROM replicas
)
SELECT object_name, object_kind, column_count::INT AS column_count, row_count FROM objects
