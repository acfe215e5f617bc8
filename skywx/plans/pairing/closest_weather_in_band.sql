SELECT position_id, ciudad, reading_id, temperatura, velocidad_viento, deltaT, count(*) OVER partners AS candidates
FROM $pairs
WINDOW partners AS (PARTITION BY position_id)
QUALIFY row_number() OVER (partners ORDER BY abs(deltaT), weather_time, reading_arrival DESC, reading_id DESC) = 1
