-- uses: typed_events
SELECT * EXCLUDE (channel, customer_name, email, country, tier)
FROM typed_events
WHERE contains(file_name, 'payments.public.transactions/')
