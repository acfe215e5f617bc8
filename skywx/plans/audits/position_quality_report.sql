SELECT ciudad, (ingest_time AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS positions,
       count(*) FILTER ($call_sign IS NULL) AS no_call_sign,
       count(*) FILTER (lat + lon IS NULL) AS no_position,
       count(*) FILTER (lat + lon IS NOT NULL AND (abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0)))
           AS bad_position,
       count(*) FILTER (alt_baro < -2000 OR alt_baro > 60000) AS bad_altitude,
       count(*) FILTER (aviation_time IS NULL) AS no_time,
       count(*) FILTER (occurrence > 1) AS repeats
FROM (
    SELECT *, row_number() OVER copies AS occurrence
    FROM aircraft_positions
    WINDOW copies AS (PARTITION BY ciudad, flight, lat, lon, alt_baro, category, aviation_time ORDER BY position_id)
)
GROUP BY ALL
