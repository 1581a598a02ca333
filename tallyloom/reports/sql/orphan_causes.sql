-- uses: reconcile_ledger
WITH orphans AS (
    SELECT transaction_id, business_date, settled_amount, (
        SELECT min(t.transaction_id)
        FROM current_transactions t
        WHERE nullif(translate(lower(t.transaction_id), ' -', ''), '') = translate(lower(r.transaction_id), ' -', '')
    ) AS similar_id
    FROM reconcile_ledger r
    WHERE break_type = 'ORPHAN_SETTLEMENT'
)
SELECT
    o.transaction_id, business_date, settled_amount,
    CASE
        WHEN is_deleted THEN 'deleted'
        WHEN status = 'pending' THEN 'pending'
        WHEN t.transaction_id IS NOT NULL THEN 'no_status'
        WHEN similar_id IS NOT NULL THEN 'id_format'
        ELSE 'unknown'
    END AS cause,
    coalesce(t.transaction_id, similar_id) AS ledger_id
FROM orphans o LEFT JOIN current_transactions t ON t.transaction_id = o.transaction_id
