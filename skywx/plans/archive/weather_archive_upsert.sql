SELECT ciudad, weather_time, temperatura, velocidad_viento, ingest_time,
       CASE WHEN bool_and(is_message) OVER same_key THEN 'inserted' WHEN is_message THEN 'updated' ELSE 'kept' END
           AS outcome
FROM (
    SELECT ciudad, weather_time, temperatura, velocidad_viento, ingest_time, false AS is_message, reading_id AS id
    FROM weather_readings
    UNION ALL
    SELECT ciudad, weather_time, temperatura, velocidad_viento, ingest_time, true, message_id FROM $weather_rows
)
WHERE ciudad IS NOT NULL AND weather_time IS NOT NULL
WINDOW same_key AS (PARTITION BY ciudad, weather_time)
QUALIFY row_number() OVER (same_key ORDER BY ingest_time DESC, is_message DESC, id DESC) = 1
