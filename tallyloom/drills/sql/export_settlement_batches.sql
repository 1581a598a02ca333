-- uses: captured_payments as payments, priced_payments
SELECT * EXCLUDE (copy_no) FROM priced_payments
