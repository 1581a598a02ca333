SELECT * REPLACE (upper(currency) AS currency, timezone('UTC', settled_at) AS settled_at)
FROM settlements
