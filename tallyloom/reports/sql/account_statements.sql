-- uses: cash_positions
SELECT
    transaction_id, account_id, currency, business_date, break_type,
    row_number() OVER so_far AS line_no, charged, settled,
    CAST(sum(charged) OVER so_far AS DECIMAL(22, 2)) AS running_charged,
    CAST(sum(charged - settled) OVER so_far AS DECIMAL(22, 2)) AS running_unsettled
FROM cash_positions
WHERE account_id IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id, currency ORDER BY business_date, transaction_id)
