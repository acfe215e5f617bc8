WITH slots AS (
    SELECT r.ciudad, weather_time, velocidad_viento AS wind, count(DISTINCT call_sign) AS traffic
    FROM $current_readings r LEFT JOIN $identified p
        ON r.ciudad = p.ciudad AND aviation_time >= weather_time AND epoch(aviation_time) < epoch(weather_time) + 900
    WHERE velocidad_viento IS NOT NULL
    GROUP BY ALL
)
SELECT ciudad, count(*) AS slots, avg(wind) AS mean_wind, avg(traffic) AS mean_traffic,
       CASE WHEN min(wind) < max(wind) AND min(traffic) < max(traffic) THEN corr(traffic, wind) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(traffic, wind) END AS slope
FROM slots
GROUP BY ciudad
HAVING count(*) >= 10
