-- The deal changes that have their required values, typed.
WITH typed AS (
    SELECT
        try_cast(regexp_extract(deal_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS deal_id,
        try_cast(regexp_extract(investor_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS investor_id,
        try_cast(regexp_extract(fund_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS fund_id,
        CASE
            WHEN regexp_full_match(deal_date, ' *\d{4}(-\d\d?(-\d\d?([ T].*)?)?)? *')
                THEN try_strptime(regexp_extract(deal_date, '[0-9-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])
            WHEN regexp_full_match(deal_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(deal_date, '%m/%d/%Y')
        END::DATE AS deal_date,
        try_cast(regexp_extract(deal_size_mn, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(19, 2))
            AS deal_size_mn,
        try_cast(regexp_extract(stake_pct, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(19, 2))
            AS stake_pct,
        change_action, snapshot_date
    FROM deal_changes
)
SELECT * FROM typed WHERE deal_id IS NOT NULL AND investor_id IS NOT NULL AND snapshot_date IS NOT NULL
