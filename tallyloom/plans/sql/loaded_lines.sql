-- Every settlement row, and whether it is from its line's first load.
SELECT *, rank() OVER (
    PARTITION BY settlement_id, transaction_id, amount, currency, fee, settled_at, batch_date
    ORDER BY loaded_at, file_name
) = 1 AS is_kept
FROM settlements
