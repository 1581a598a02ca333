-- uses: current_transactions, account_history
SELECT DISTINCT ON (t.transaction_id)
    t.transaction_id, t.account_id, t.created_at, t.amount,
    v.account_version_key, v.tier, v.country, v.status AS account_status,
    coalesce(v.status IN ('frozen', 'closed'), false) AS on_inactive_account
FROM current_transactions t
LEFT JOIN account_history v
    ON v.account_id = t.account_id AND v.valid_from <= t.created_at AND t.created_at < coalesce(v.valid_to, 'infinity')
WHERE NOT t.is_deleted
ORDER BY v.cdc_lsn DESC
