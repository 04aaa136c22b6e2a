-- What is wrong with each snapshot.
WITH per_fund AS (
    SELECT snapshot_date, fund_id, count(*) AS copies,
        count(DISTINCT (fund_name, manager_id, strategy, fund_status, fund_size_mn, management_fee_pct,
            carry_pct, terms_note)) AS variants
    FROM fund_snapshots WHERE fund_id IS NOT NULL GROUP BY ALL
),
per_date AS (
    SELECT snapshot_date, count(*) AS total_rows, count(*) - count(fund_id) AS null_key_rows,
        count(DISTINCT fund_id) AS funds, min(load_dts) AS arrived,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lag(count(DISTINCT fund_id)) OVER (ORDER BY snapshot_date) AS previous_funds
    FROM fund_snapshots WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
)
SELECT snapshot_date, total_rows, null_key_rows, funds,
    (SELECT count(*) FROM per_fund x WHERE x.snapshot_date = d.snapshot_date AND copies > 1) AS repeated_funds,
    (SELECT count(*) FROM per_fund x WHERE x.snapshot_date = d.snapshot_date AND variants > 1) AS conflicting_funds,
    (SELECT count(*) FROM per_fund x WHERE x.snapshot_date = d.previous_date
        AND fund_id NOT IN (SELECT fund_id FROM per_fund y WHERE y.snapshot_date = d.snapshot_date)) AS vanished_funds,
    coalesce(funds < previous_funds / 2, false) AS shrunk,
    EXISTS (SELECT 1 FROM per_date x WHERE x.snapshot_date > d.snapshot_date AND x.arrived < d.arrived) AS arrived_late
FROM per_date d
