WITH readings AS (SELECT * FROM $current_readings WHERE temperatura IS NOT NULL)
SELECT a.reading_id, a.ciudad, a.weather_time, a.temperatura, median(b.temperatura) AS local_median,
       count(*) AS neighbours
FROM readings a JOIN readings b
    ON a.ciudad = b.ciudad AND abs(epoch(a.weather_time) - epoch(b.weather_time)) BETWEEN 1 AND 3600
GROUP BY ALL
HAVING neighbours >= 3 AND round(abs(any_value(a.temperatura) - local_median), 6) > 5
