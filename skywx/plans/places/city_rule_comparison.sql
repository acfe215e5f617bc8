WITH choices AS (
    SELECT CASE WHEN barcelona_distance < girona_distance OR barcelona_distance < tarragona_distance THEN 'Barcelona'
                WHEN girona_distance < tarragona_distance THEN 'Girona'
                ELSE 'Tarragona' END AS rule_city,
           CASE WHEN barcelona_distance + girona_distance + tarragona_distance IS NULL THEN NULL
                WHEN tarragona_distance <= least(barcelona_distance, girona_distance) THEN 'Tarragona'
                WHEN girona_distance <= barcelona_distance THEN 'Girona'
                ELSE 'Barcelona' END AS smallest_city,
           (SELECT ciudad FROM $home_airports b WHERE $km IS NOT NULL ORDER BY $km, turn DESC LIMIT 1) AS position_city
    FROM (SELECT *, latitud AS lat, longitud AS lon FROM aircraft_distances) a
)
SELECT *, count(*) AS aircraft_rows, count(*) / (SELECT count(*) FROM aircraft_distances) AS share
FROM choices
GROUP BY rule_city, smallest_city, position_city
