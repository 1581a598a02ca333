-- uses: drill_plan
SELECT transaction_id, expected_break, batch_date FROM drill_plan WHERE expected_break IS NOT NULL
