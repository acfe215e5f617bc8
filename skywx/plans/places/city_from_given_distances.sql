SELECT *, CASE WHEN barcelona_distance < girona_distance OR barcelona_distance < tarragona_distance THEN 'Barcelona'
               WHEN girona_distance < tarragona_distance THEN 'Girona'
               ELSE 'Tarragona' END AS ciudad
FROM aircraft_distances
