-- The earliest snapshot after 5 May 2025.
WITH dates AS (
    SELECT DISTINCT snapshot_date FROM fund_snapshots WHERE snapshot_date IS NOT NULL
),
kept AS (
    SELECT *,
        [fund_name, manager_id, strategy, fund_status, fund_size_mn, management_fee_pct, carry_pct, terms_note]
            AS payload
    FROM fund_snapshots
    WHERE snapshot_date IS NOT NULL AND fund_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, fund_id
        ORDER BY load_dts DESC, source_file DESC, fund_name DESC NULLS LAST, manager_id DESC NULLS LAST,
            strategy DESC NULLS LAST, fund_status DESC NULLS LAST, fund_size_mn DESC NULLS LAST,
            management_fee_pct DESC NULLS LAST, carry_pct DESC NULLS LAST, terms_note DESC NULLS LAST) = 1
),
pending AS (
    SELECT * FROM dates WHERE snapshot_date > DATE '2025-05-05'
)
SELECT fund_id, fund_name, manager_id, strategy, fund_status, fund_size_mn, management_fee_pct, carry_pct, terms_note,
    snapshot_date, (SELECT count(*) FROM pending)::INT AS pending_snapshots
FROM kept
WHERE snapshot_date = (SELECT min(snapshot_date) FROM pending)
