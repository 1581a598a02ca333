-- Classifies and values each id for each as_of in "sides", a name that the caller binds.
WITH totals AS (
    SELECT
        as_of,
        transaction_id,
        max(account_id) AS account_id,
        max(status) AS ledger_status,
        coalesce(max(currency) FILTER (NOT is_line), min(currency)) AS currency,
        max(amount) FILTER (NOT is_line) AS ledger_amount,
        sum(amount) FILTER (is_line) AS settled_amount,
        count(*) FILTER (is_line) AS settlement_count,
        max(dated) FILTER (NOT is_line) AS transaction_date,
        min(dated) FILTER (is_line) AS batch_date
    FROM sides
    WHERE is_line OR status != 'pending'
    GROUP BY ALL
),
named AS (
    SELECT *, if(transaction_date >= as_of, 'AWAITING_SETTLEMENT', 'MISSING_SETTLEMENT') AS break_type,
           if(transaction_date >= as_of, 0, ledger_amount) AS risk
    FROM totals
    WHERE ledger_status != 'failed' AND settlement_count = 0
    UNION ALL
    SELECT *, if(ledger_amount != settled_amount, 'AMOUNT_MISMATCH', 'MATCHED'),
           coalesce(abs(ledger_amount - settled_amount), 0)
    FROM totals
    WHERE ledger_status != 'failed' AND settlement_count = 1
    UNION ALL
    SELECT *, 'DUPLICATE_SETTLEMENT', settled_amount - ledger_amount
    FROM totals
    WHERE ledger_status != 'failed' AND settlement_count > 1
    UNION ALL
    SELECT *, if(ledger_status IS NULL, 'ORPHAN_SETTLEMENT', 'STATUS_MISMATCH'), settled_amount
    FROM totals
    WHERE coalesce(ledger_status, 'failed') = 'failed' AND settlement_count > 0
)
SELECT
    * EXCLUDE (break_type, risk),
    coalesce(transaction_date, batch_date) AS business_date,
    break_type,
    break_type != 'MATCHED' AND break_type != 'AWAITING_SETTLEMENT' AS is_break,
    risk AS amount_at_risk
FROM named
