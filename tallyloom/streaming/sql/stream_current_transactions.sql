-- uses: current_transactions
SELECT * EXCLUDE (_loaded_at) FROM current_transactions
