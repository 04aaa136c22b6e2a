-- The clusters of contacts that share a CRD or an address, from all reachable pairs.
WITH RECURSIVE contacts AS (
    SELECT * FROM crm_contacts
    WHERE store = 'live' AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY crm_contact_id ORDER BY start_at DESC) = 1
),
marks AS (
    SELECT crm_contact_id AS id, unnest([
        try_cast(regexp_extract(rep_crd, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)::VARCHAR,
        CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END
    ]) AS mark
    FROM contacts
),
links AS MATERIALIZED (
    SELECT DISTINCT a.id AS near, b.id AS far FROM marks a JOIN marks b USING (mark)
),
reach AS (
    SELECT crm_contact_id, crm_contact_id AS other FROM contacts
    UNION
    SELECT crm_contact_id, far FROM reach JOIN links ON near = other
)
SELECT crm_contact_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    first(crm_contact_id) OVER (PARTITION BY cluster_id ORDER BY last_modified_date DESC, crm_contact_id)
        AS survivor_id
FROM (SELECT crm_contact_id, min(other) AS cluster_id FROM reach GROUP BY ALL)
JOIN contacts USING (crm_contact_id)
