-- uses: current_transactions
SELECT
    transaction_id, account_id, amount, currency, transaction_date,
    CAST(DATE '2026-03-29' - transaction_date AS INTEGER) AS age_days,
    (SELECT count(DISTINCT c.cdc_lsn) FROM stage_transactions c WHERE c.transaction_id = t.transaction_id)
        AS change_count,
    EXISTS (FROM settlements s WHERE s.transaction_id = t.transaction_id) AS has_settlement
FROM current_transactions t
WHERE NOT is_deleted AND status = 'pending' AND transaction_date < DATE '2026-03-29'
