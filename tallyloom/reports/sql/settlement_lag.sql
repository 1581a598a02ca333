-- uses: reconcile_ledger
SELECT DISTINCT
    transaction_date,
    CAST(batch_date - transaction_date AS INTEGER) AS lag_days,
    count(*) OVER (PARTITION BY transaction_date, batch_date) AS transactions,
    count(*) OVER (PARTITION BY transaction_date) AS cohort_size,
    cume_dist() OVER (PARTITION BY transaction_date ORDER BY batch_date NULLS LAST) AS settled_share
FROM reconcile_ledger
WHERE ledger_status IN ('succeeded', 'refunded')
QUALIFY lag_days IS NOT NULL
