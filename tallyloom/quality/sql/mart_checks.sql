-- uses: account_history, current_transactions, reconcile_ledger, daily_scorecard
-- uses: transactions_without_account, value_conservation
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('account_history', 'unique', 'account_version_key', (SELECT count(*) FROM (
        SELECT 1 FROM account_history GROUP BY account_version_key HAVING count(account_version_key) > 1))),
    ('account_history', 'not_null', 'account_version_key',
        (SELECT count(*) - count(account_version_key) FROM account_history)),
    ('account_history', 'not_null', 'account_id', (SELECT count(*) - count(account_id) FROM account_history)),
    ('account_history', 'one_current', 'account_id', (SELECT count(*) FROM (
        SELECT 1 FROM account_history GROUP BY account_id HAVING count(*) FILTER (is_current) > 1))),
    ('current_transactions', 'unique', 'transaction_id', (SELECT count(*) FROM (
        SELECT 1 FROM current_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('current_transactions', 'not_null', 'transaction_id',
        (SELECT count(*) - count(transaction_id) FROM current_transactions)),
    ('current_transactions', 'not_null', 'account_id', (SELECT count(*) - count(account_id) FROM current_transactions)),
    ('current_transactions', 'relationship', 'account_id', (SELECT count(*) FROM transactions_without_account)),
    ('reconcile_ledger', 'unique', 'transaction_id', (SELECT count(*) FROM (
        SELECT 1 FROM reconcile_ledger GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('reconcile_ledger', 'accepted_values', 'break_type',
        (SELECT count(*) FROM reconcile_ledger WHERE break_type NOT IN (
            'MATCHED', 'AWAITING_SETTLEMENT', 'MISSING_SETTLEMENT', 'AMOUNT_MISMATCH',
            'DUPLICATE_SETTLEMENT', 'ORPHAN_SETTLEMENT', 'STATUS_MISMATCH'))),
    ('reconcile_ledger', 'conservation', 'ledger_amount', (SELECT count(*) FROM value_conservation WHERE NOT passed)),
    ('daily_scorecard', 'unique', 'business_date', (SELECT count(*) FROM (
        SELECT 1 FROM daily_scorecard GROUP BY business_date HAVING count(business_date) > 1))),
    ('daily_scorecard', 'not_null', 'business_date', (SELECT count(*) - count(business_date) FROM daily_scorecard))
) checks(model, check_name, column_name, failures)
