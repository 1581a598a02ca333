-- uses: staging_checks, mart_checks, current_accounts
WITH results AS (FROM staging_checks UNION ALL FROM mart_checks),
models(model, row_count, upstream) AS (VALUES
    ('stage_accounts', (SELECT count(*) FROM stage_accounts), []),
    ('stage_transactions', (SELECT count(*) FROM stage_transactions), []),
    ('stage_settlements', (SELECT count(*) FROM stage_settlements), []),
    ('account_history', (SELECT count(*) FROM account_history), ['stage_accounts']),
    ('current_accounts', (SELECT count(*) FROM current_accounts), ['stage_accounts']),
    ('snapshot_accounts_polled', (SELECT count(updated_at) FROM current_accounts), ['stage_accounts']),
    ('current_transactions', (SELECT count(*) FROM current_transactions), ['stage_transactions']),
    ('reconcile_ledger', (SELECT count(*) FROM reconcile_ledger),
        ['stage_transactions', 'stage_settlements', 'current_transactions']),
    ('daily_scorecard', (SELECT count(*) FROM daily_scorecard),
        ['stage_transactions', 'stage_settlements', 'current_transactions', 'reconcile_ledger'])
)
SELECT *, NOT blocked AND failed_checks = 0 AS released
FROM (
    SELECT
        model, row_count,
        (SELECT count(*) FROM results WHERE results.model = models.model) AS checks,
        (SELECT count(*) FROM results WHERE results.model = models.model AND NOT passed) AS failed_checks,
        EXISTS (FROM results WHERE list_contains(upstream, results.model) AND NOT passed) AS blocked
    FROM models
)
