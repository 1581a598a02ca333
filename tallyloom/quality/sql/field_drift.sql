WITH objects AS (
    SELECT string_split(file_name, '/')[2] AS topic, doc, loaded_at, count(*) OVER (PARTITION BY topic) AS topic_records
    FROM (SELECT *, CASE WHEN json_valid(record) THEN record END AS doc FROM cdc_events)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    topic,
    field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
         WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(field.type) END AS json_type,
    count(*) AS record_count,
    count(*) / any_value(topic_records) AS record_share,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM objects, json_each(doc) field
GROUP BY ALL
