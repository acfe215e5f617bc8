-- Decoded feed lines.
SELECT *, time_text AS "now", coalesce($epoch_time, $spaced_time) AS aviation_time
FROM (
    SELECT line_id, feed_id, ingest_time, value, doc,
           json_extract_string(doc, 'now') AS time_text,
           CASE WHEN json_type(doc, 'ac') = 'ARRAY' THEN json_extract(doc, 'ac')::JSON[] END AS ac
    FROM (SELECT *, $json_object AS doc FROM (SELECT *, value AS text FROM flight_messages))
)
