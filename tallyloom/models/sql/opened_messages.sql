-- The broker messages that carry a row image.
SELECT *
FROM (
    SELECT *, CASE WHEN (envelope ->> 'op') = 'd' THEN envelope -> 'before' ELSE envelope -> 'after' END AS image
    FROM (SELECT *, CASE WHEN json_valid(message_value) THEN message_value END AS envelope FROM change_messages)
)
WHERE json_type(image) = 'OBJECT'
