SELECT
    settlement_id,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    count(DISTINCT (file_name, loaded_at)) AS load_count,
    count(DISTINCT transaction_id) AS transaction_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM settlements
GROUP BY settlement_id
HAVING count(settlement_id) > 1
