SELECT line_id, ac_index, r.ciudad, aviation_time, message_id, temperatura, velocidad_viento, $delta_t AS deltaT
FROM $home_reports r LEFT JOIN $weather_rows w
    ON r.ciudad = w.ciudad AND w.ingest_time < r.ingest_time AND weather_time IS NOT NULL
WHERE r.ciudad IS NOT NULL AND aviation_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY line_id, ac_index ORDER BY weather_time DESC, w.ingest_time DESC, message_id DESC
) = 1
