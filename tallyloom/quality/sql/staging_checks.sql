-- uses: stage_accounts, stage_transactions, stage_settlements
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stage_accounts', 'not_null', 'account_id', (SELECT count(*) - count(account_id) FROM stage_accounts)),
    ('stage_accounts', 'not_null', 'cdc_lsn', (SELECT count(*) - count(cdc_lsn) FROM stage_accounts)),
    ('stage_accounts', 'accepted_values', 'cdc_op',
        (SELECT count(*) FROM stage_accounts WHERE cdc_op NOT IN ('r', 'c', 'u', 'd'))),
    ('stage_transactions', 'not_null', 'transaction_id',
        (SELECT count(*) - count(transaction_id) FROM stage_transactions)),
    ('stage_transactions', 'not_null', 'cdc_lsn', (SELECT count(*) - count(cdc_lsn) FROM stage_transactions)),
    ('stage_transactions', 'accepted_values', 'status',
        (SELECT count(*) FROM stage_transactions WHERE status NOT IN ('pending', 'succeeded', 'failed', 'refunded'))),
    ('stage_settlements', 'unique', 'settlement_id', (SELECT count(*) FROM (
        SELECT 1 FROM stage_settlements GROUP BY settlement_id HAVING count(settlement_id) > 1))),
    ('stage_settlements', 'not_null', 'settlement_id', (SELECT count(*) - count(settlement_id) FROM stage_settlements)),
    ('stage_settlements', 'not_null', 'transaction_id',
        (SELECT count(*) - count(transaction_id) FROM stage_settlements)),
    ('stage_settlements', 'not_null', 'amount', (SELECT count(*) - count(amount) FROM stage_settlements))
) checks(model, check_name, column_name, failures)
