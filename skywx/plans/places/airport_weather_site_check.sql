SELECT airport_id, a.ciudad, min($km) FILTER (a.ciudad = b.ciudad) AS own_km,
       first(b.ciudad ORDER BY $km, b.ciudad) AS nearest_city, min($km) AS nearest_km,
       own_km IS NULL OR nearest_km < own_km AS better_site
FROM airports a LEFT JOIN $polling_sites b ON true
GROUP BY airport_id, a.ciudad
