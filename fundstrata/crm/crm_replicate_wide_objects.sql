-- The size of each of the six replicas. Its columns are the replicated ones, start_at and end_at.
WITH pulls (object_name, record_id, changed_at, extracted_at, pull_id, is_deleted) AS (
    SELECT 'account', record_id, system_modstamp, extracted_at, pull_id, is_deleted FROM crm_pull_account
    UNION ALL
    SELECT 'contact', record_id, system_modstamp, extracted_at, pull_id, is_deleted FROM crm_pull_contact
    UNION ALL
    SELECT object_name, record_id, system_modstamp, extracted_at, pull_id,
        coalesce(investment__is_deleted, fund_availability__is_deleted, opportunity__is_deleted)
    FROM crm_pull_others
),
widths (object_name, column_count) AS (
    VALUES ('account', 622), ('contact', 734), ('investment', 211), ('record_type', 15), ('fund_availability', 20),
        ('opportunity', 8)
),
winners AS (
    SELECT DISTINCT ON (object_name, record_id, changed_at) * FROM pulls ORDER BY extracted_at DESC, pull_id DESC
),
history AS (
    SELECT *, changed_at = max(changed_at) OVER (PARTITION BY object_name, record_id) AS is_open
    FROM winners
    QUALIFY is_deleted IS NOT TRUE
)
SELECT object_name, column_count, count(DISTINCT record_id) AS records, count(*) AS versions,
    count(*) FILTER (is_open) AS open_versions, max(changed_at) AS last_change
FROM history JOIN widths USING (object_name)
GROUP BY object_name, column_count
