SELECT airport_id, ring_km, len(altitudes) AS positions,
       altitudes[(positions + 9) // 10] AS alt_p10,
       altitudes[(positions + 1) // 2] AS alt_p50,
       altitudes[(9 * positions + 9) // 10] AS alt_p90
FROM (
    SELECT airport_id, (floor($km / 5) * 5)::INT AS ring_km, list(alt_baro ORDER BY alt_baro) AS altitudes
    FROM aircraft_positions a JOIN airports b USING (ciudad)
    WHERE alt_baro IS NOT NULL AND abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND $km < 50
    GROUP BY ALL
)
