WITH winds AS (
    SELECT *, coalesce(lag(velocidad_viento) OVER in_order >= 40
                       AND epoch(weather_time) - epoch(lag(weather_time) OVER in_order) <= 1800, false) AS continues
    FROM $current_readings
    WHERE velocidad_viento IS NOT NULL
    WINDOW in_order AS (PARTITION BY ciudad ORDER BY weather_time)
),
episodes AS (
    SELECT ciudad, min(weather_time) AS start_time, max(weather_time) AS end_time, count(*) AS readings,
           max(velocidad_viento) AS peak_wind
    FROM (
        SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY ciudad ORDER BY weather_time) AS episode
        FROM winds
        WHERE velocidad_viento >= 40
    )
    GROUP BY ciudad, episode
)
SELECT e.*, count(DISTINCT call_sign) AS flights
FROM episodes e LEFT JOIN $identified p
    ON p.ciudad = e.ciudad AND aviation_time >= start_time AND epoch(aviation_time) < epoch(end_time) + 900
GROUP BY ALL
