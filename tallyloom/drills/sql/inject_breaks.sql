-- uses: drill_payments as payments, priced_payments
SELECT * FROM priced_payments
