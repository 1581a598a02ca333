-- uses: account_history, snapshot_accounts_polled
SELECT
    account_id,
    count(*) AS log_versions,
    count(*) FILTER (lost) AS lost_versions,
    min(cdc_lsn) FILTER (lost) AS first_lost_lsn,
    count(*) FILTER (lost AND status IN ('frozen', 'closed')) AS lost_inactive
FROM (
    SELECT *, NOT EXISTS (
        FROM snapshot_accounts_polled p WHERE p.account_id = v.account_id AND p.cdc_lsn = v.cdc_lsn
    ) AS lost
    FROM account_history v
    WHERE valid_from > TIMESTAMP '2026-03-23 06:00:00' AND valid_from <= TIMESTAMP '2026-03-29 06:00:00'
)
GROUP BY account_id
HAVING lost_versions > 0
