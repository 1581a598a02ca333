-- uses: account_history
SELECT CAST(midnight AS DATE) AS snapshot_date, country, tier, status, count(*) AS accounts
FROM (
    SELECT DISTINCT ON (midnight, account_id) *
    FROM generate_series(TIMESTAMP '2026-03-03', TIMESTAMP '2026-03-29', INTERVAL 1 DAY) moments(midnight)
    JOIN account_history ON valid_from <= midnight AND midnight < coalesce(valid_to, 'infinity')
    ORDER BY cdc_lsn DESC
)
GROUP BY ALL
