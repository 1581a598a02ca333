-- uses: drill_plan
SELECT transaction_id, final_amount AS amount, currency, batch_date,
       unnest(if(expected_break = 'DUPLICATE_SETTLEMENT', [1, 2], [1])) AS copy_no
FROM drill_plan
WHERE expected_break IS DISTINCT FROM 'MISSING_SETTLEMENT'
