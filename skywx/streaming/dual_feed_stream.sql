SELECT 'weather' AS feed, message_id AS source_id, 0 AS ac_index, ciudad, "timestamp", temperatura, velocidad_viento
FROM $weather_rows
UNION ALL BY NAME
SELECT 'flights' AS feed, line_id AS source_id, ac_index, flight, lat, lon, alt_baro, category
FROM $reports
