-- Reports with their distances to the home airports and the nearest one's city.
SELECT a.*,
       max($km) FILTER (b.turn = 1) AS distance_to_barcelona,
       max($km) FILTER (b.turn = 2) AS distance_to_girona,
       max($km) FILTER (b.turn = 3) AS distance_to_tarragona,
       first(b.ciudad ORDER BY $km, b.turn DESC) FILTER ($km IS NOT NULL) AS ciudad
FROM $reports a, $home_airports b
GROUP BY ALL
