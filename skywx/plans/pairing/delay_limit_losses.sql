SELECT ciudad, $flight_date AS flight_date, count(*) AS pairs,
       count(*) FILTER (NOT late_report AND NOT late_weather) AS kept,
       count(*) FILTER (late_report AND NOT late_weather) AS lost_to_flights,
       count(*) FILTER (NOT late_report AND late_weather) AS lost_to_weather,
       count(*) FILTER (late_report AND late_weather) AS lost_to_both
FROM (
    SELECT ciudad, aviation_time,
           floor(epoch(r.ingest_time)) - epoch(aviation_time) > 60 AS late_report,
           floor(epoch(w.ingest_time)) - epoch(weather_time) > 1800 AS late_weather
    FROM $home_reports r JOIN $weather_rows w USING (ciudad)
    WHERE $delta_t BETWEEN -1800 AND 60
)
GROUP BY ALL
