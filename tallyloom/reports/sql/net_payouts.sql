-- uses: stage_settlements
SELECT *, CAST(sum(net) OVER (PARTITION BY currency ORDER BY batch_date NULLS LAST) AS DECIMAL(22, 2)) AS cumulative_net
FROM (
    SELECT
        batch_date, currency, count(*) AS line_count,
        CAST(sum(coalesce(amount, 0)) AS DECIMAL(22, 2)) AS gross,
        CAST(sum(coalesce(fee, 0)) AS DECIMAL(22, 2)) AS fees,
        CAST(gross - fees AS DECIMAL(22, 2)) AS net
    FROM (SELECT DISTINCT * EXCLUDE (file_name, loaded_at) FROM stage_settlements)
    GROUP BY batch_date, currency
)
