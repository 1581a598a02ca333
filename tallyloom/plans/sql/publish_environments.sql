-- uses: published_sides as sides, scored_sides, current_accounts
WITH environments(environment, lag_days, judged) AS (VALUES ('prod', 1, DATE '2026-03-28'), ('dev', 2, DATE '2026-03-27')),
changes AS (
    SELECT DISTINCT ON (account_id, cdc_lsn) *
    FROM stage_accounts
    WHERE account_id IS NOT NULL AND cdc_lsn IS NOT NULL AND loaded_at <= TIMESTAMPTZ '2026-03-28 06:00:00+00'
    ORDER BY file_name DESC, file_row_number DESC, loaded_at DESC
),
polled AS (SELECT DISTINCT ON (account_id) * FROM changes ORDER BY cdc_lsn DESC),
shared(model, kind, row_count, max_lsn) AS (
    SELECT 'stage_accounts', 'view', count(*), max(cdc_lsn) FROM stage_accounts
    UNION ALL SELECT 'stage_transactions', 'view', count(*), max(cdc_lsn) FROM stage_transactions
    UNION ALL SELECT 'stage_settlements', 'view', count(*), NULL FROM stage_settlements
    UNION ALL SELECT 'current_accounts', 'view', count(*), max(cdc_lsn) FROM current_accounts
    UNION ALL SELECT 'account_history', 'table', count(*), max(cdc_lsn) FROM changes WHERE NOT is_deleted
    UNION ALL SELECT 'current_transactions', 'table', count(*), max(cdc_lsn) FROM published_ledger
    UNION ALL SELECT 'snapshot_accounts_polled', 'table', count(*), max(cdc_lsn)
    FROM polled WHERE NOT is_deleted AND updated_at IS NOT NULL
)
SELECT environment, model, kind, lag_days, row_count, max_lsn, NULL AS awaiting, NULL AS missing
FROM environments, shared
UNION ALL
SELECT
    environment, model, 'table', lag_days,
    CAST(if(model = 'daily_scorecard', count(as_of), coalesce(sum(transactions), 0)) AS BIGINT), NULL,
    CAST(coalesce(sum(awaiting_settlement), 0) AS BIGINT), CAST(coalesce(sum(missing_settlement), 0) AS BIGINT)
FROM environments
CROSS JOIN (VALUES ('reconcile_ledger'), ('daily_scorecard')) m(model)
LEFT JOIN scored_sides ON as_of = judged
GROUP BY environment, model, lag_days
