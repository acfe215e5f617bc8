WITH readings AS (SELECT * FROM $current_readings WHERE temperatura + velocidad_viento IS NOT NULL),
brackets AS (
    SELECT position_id, p.ciudad, a, b, epoch(aviation_time) - epoch(a.weather_time) AS since_s,
           epoch(b.weather_time) - epoch(aviation_time) AS until_s,
           CASE WHEN since_s = 0 THEN 0 ELSE since_s / (since_s + until_s) END AS share
    FROM aircraft_positions p
    ASOF JOIN readings a ON p.ciudad = a.ciudad AND aviation_time >= a.weather_time
    ASOF JOIN readings b ON p.ciudad = b.ciudad AND aviation_time <= b.weather_time
)
SELECT position_id, ciudad, a.weather_time AS before_time, b.weather_time AS after_time,
       a.temperatura * (1 - share) + b.temperatura * share AS temperatura,
       a.velocidad_viento * (1 - share) + b.velocidad_viento * share AS velocidad_viento
FROM brackets
WHERE since_s <= 1800 AND until_s <= 1800
