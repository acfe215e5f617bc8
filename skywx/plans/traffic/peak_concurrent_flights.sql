WITH reports AS (SELECT DISTINCT ciudad, call_sign, aviation_time FROM $identified),
moments AS (
    SELECT a.ciudad, a.aviation_time, count(DISTINCT b.call_sign) AS present
    FROM reports a JOIN reports b
        ON a.ciudad = b.ciudad AND epoch(a.aviation_time) - epoch(b.aviation_time) BETWEEN 0 AND 119
    GROUP BY ALL
)
SELECT ciudad, $flight_date AS flight_date, max(present) AS peak_flights,
       first(aviation_time ORDER BY present DESC, aviation_time) AS peak_time
FROM moments
GROUP BY ALL
