-- uses: account_history
SELECT account_id, cdc_lsn, issue, valid_from, valid_to
FROM (
    SELECT
        account_id, cdc_lsn, valid_from, valid_to,
        valid_from IS NULL AS no_start,
        valid_to = valid_from AS empty,
        valid_to < valid_from AS reversed,
        valid_to < lead(valid_from) OVER in_log_order AS gap,
        is_current AND lead(cdc_lsn) OVER in_log_order IS NOT NULL AS extra_current
    FROM account_history
    WINDOW in_log_order AS (PARTITION BY account_id ORDER BY cdc_lsn)
) UNPIVOT (applies FOR issue IN (no_start, empty, reversed, gap, extra_current))
WHERE applies
