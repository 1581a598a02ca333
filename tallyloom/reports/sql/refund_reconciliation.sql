-- uses: live_refunds
WITH records AS (
    SELECT DISTINCT * EXCLUDE (file_name, loaded_at) FROM refund_records WHERE transaction_id IS NOT NULL
),
matched AS (
    SELECT
        coalesce(r.transaction_id, l.transaction_id) AS transaction_id,
        any_value(account_id) AS account_id,
        coalesce(any_value(r.currency), min(upper(l.currency))) AS currency,
        any_value(r.amount) AS ledger_amount,
        any_value(refunded_at) AS refunded_at,
        count(l.transaction_id) AS refund_lines,
        CAST(coalesce(sum(l.amount), 0) AS DECIMAL(22, 2)) AS returned_amount,
        bool_or(upper(l.currency) != r.currency) AS other_currency,
        count(r.transaction_id) > 0 AS expected
    FROM live_refunds r FULL JOIN records l ON l.transaction_id = r.transaction_id
    GROUP BY 1
),
informed AS (
    SELECT
        *,
        EXISTS (FROM settlements s WHERE s.transaction_id = m.transaction_id) AS paid_out,
        EXISTS (FROM refund_records b WHERE b.batch_date = CAST(m.refunded_at AS DATE)) AS batch_came
    FROM matched m
)
SELECT
    * EXCLUDE (other_currency, expected, paid_out, batch_came),
    CASE
        WHEN NOT expected THEN 'UNEXPECTED_REFUND'
        WHEN refund_lines = 0 AND NOT paid_out THEN 'NOTHING_TO_RETURN'
        WHEN refund_lines = 0 AND refunded_at >= TIMESTAMP '2026-03-29' THEN 'AWAITING_REFUND'
        WHEN refund_lines = 0 AND refunded_at IS NOT NULL AND NOT batch_came THEN 'NO_REFUND_BATCH'
        WHEN refund_lines = 0 THEN 'MISSING_REFUND'
        WHEN other_currency THEN 'REFUND_CURRENCY_MISMATCH'
        WHEN returned_amount = ledger_amount THEN 'REFUND_MATCHED'
        WHEN returned_amount > ledger_amount AND refund_lines > 1 THEN 'DUPLICATE_REFUND'
        ELSE 'REFUND_AMOUNT_MISMATCH'
    END AS refund_status,
    refund_status NOT IN ('NOTHING_TO_RETURN', 'AWAITING_REFUND', 'NO_REFUND_BATCH', 'REFUND_MATCHED') AS is_break,
    CAST(if(is_break, if(expected, ledger_amount, 0) - returned_amount, 0) AS DECIMAL(22, 2)) AS owed_to_processor
FROM informed
