WITH advancing AS (
    SELECT * FROM $weather_rows
    WHERE ciudad IS NOT NULL AND weather_time IS NOT NULL AND velocidad_viento IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY ciudad ORDER BY ingest_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY coalesce(weather_time > max(weather_time) OVER earlier, true)
)
SELECT message_id, ciudad, weather_time,
       CASE WHEN velocidad_viento >= 40 THEN 'raised' ELSE 'cleared' END AS transition, velocidad_viento
FROM advancing
WHERE velocidad_viento >= 40 OR velocidad_viento < 30
QUALIFY transition <> lag(transition, 1, 'cleared') OVER (PARTITION BY ciudad ORDER BY weather_time)
