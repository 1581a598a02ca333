-- uses: stage_transactions
WITH valid AS (FROM stage_transactions WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL),
kept AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, cdc_lsn AS stored_lsn, loaded_at AS stored_at
    FROM valid
    WHERE loaded_at <= TIMESTAMPTZ '2026-03-22 18:00:00Z'
    ORDER BY cdc_lsn DESC, file_name DESC, file_row_number DESC, loaded_at DESC
)
SELECT
    transaction_id, count(*) AS rows_read, max(cdc_lsn) AS incoming_lsn, stored_lsn,
    coalesce(['stale', 'replay', 'update'][sign(incoming_lsn - stored_lsn) + 2], 'insert') AS merge_action
FROM valid LEFT JOIN kept USING (transaction_id)
WHERE loaded_at > coalesce((SELECT max(stored_at) - INTERVAL 1 HOUR FROM kept), '-infinity')
GROUP BY transaction_id, stored_lsn
