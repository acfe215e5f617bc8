WITH lags AS (
    SELECT feed, max(second) OVER earlier - second AS lag_s
    FROM (
        SELECT 'flights' AS feed, ingest_time, epoch(aviation_time) AS second FROM aircraft_positions
        UNION ALL
        SELECT 'weather', ingest_time, epoch(weather_time) FROM weather_readings
    )
    WHERE second IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY epoch_us(ingest_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT feed, allowance_s, count(*) AS records, count(*) FILTER (lag_s > allowance_s) AS behind,
       behind / records AS behind_share
FROM lags, unnest([0, 10, 60, 300, 1800, 7200]) AS allowances(allowance_s)
GROUP BY feed, allowance_s
