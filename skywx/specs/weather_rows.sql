-- Decoded weather messages. A measure is cast from its JSON text, so a quoted number keeps its quotes and fails.
SELECT *, time_text AS "timestamp", coalesce($iso_time, $spaced_time) AS weather_time
FROM (
    SELECT message_id, ingest_time, value, doc,
           json_extract_string(doc, 'ciudad') AS ciudad,
           json_extract_string(doc, 'timestamp') AS time_text,
           try_cast(json_extract(doc, 'temperatura')::VARCHAR AS DOUBLE) AS temperatura,
           try_cast(json_extract(doc, 'velocidad_viento')::VARCHAR AS DOUBLE) AS velocidad_viento
    FROM (SELECT *, $json_object AS doc FROM (SELECT *, try(decode(value)) AS text FROM weather_messages))
)
