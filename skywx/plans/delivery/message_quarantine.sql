SELECT * FROM (
    SELECT 'weather' AS feed, message_id AS source_id, ingest_time,
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                WHEN doc IS NULL THEN 'unreadable'
                WHEN coalesce(trim(ciudad, ' '), '') = '' THEN 'no_city'
                WHEN time_text IS NULL THEN 'no_time'
                WHEN weather_time IS NULL THEN 'bad_time' END AS reason,
           coalesce(octet_length(value), 0) AS payload_bytes
    FROM $weather_rows
    UNION ALL
    SELECT 'flights', line_id, ingest_time,
           CASE WHEN value = '' THEN 'empty'
                WHEN doc IS NULL THEN 'unreadable'
                WHEN ac IS NULL THEN 'no_aircraft_list'
                WHEN time_text IS NULL THEN 'no_time'
                WHEN aviation_time IS NULL THEN 'bad_time' END,
           strlen(value)
    FROM $envelopes
)
WHERE reason IS NOT NULL
