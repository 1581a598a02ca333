-- uses: account_history
WITH marked AS (
    SELECT *,
        lag(valid_to) OVER in_log_order = valid_from
            AND lag(tier) OVER in_log_order IS NOT DISTINCT FROM tier
            AND lag(status) OVER in_log_order IS NOT DISTINCT FROM status AS continues
    FROM account_history
    WINDOW in_log_order AS (PARTITION BY account_id ORDER BY cdc_lsn)
)
SELECT
    account_id, min(cdc_lsn) AS first_lsn, max(cdc_lsn) AS last_lsn, tier, status,
    first(valid_from ORDER BY cdc_lsn) AS valid_from, last(valid_to ORDER BY cdc_lsn) AS valid_to,
    count(*) AS version_count
FROM (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY account_id ORDER BY cdc_lsn) AS period_no
    FROM marked
)
GROUP BY account_id, period_no, tier, status
