SELECT (3 - grouping(ciudad) - grouping(flight_date) - grouping(category))::INT AS depth, ciudad, flight_date, category,
       count(*) AS pairs, count(DISTINCT position_id) AS positions, count(DISTINCT $call_sign) AS flights,
       avg(temperatura) AS mean_temperature, avg(velocidad_viento) AS mean_wind, max(velocidad_viento) AS max_wind,
       avg(deltaT) AS mean_delta_t
FROM (SELECT *, $flight_date AS flight_date FROM $pairs)
GROUP BY ROLLUP (ciudad, flight_date, category)
HAVING count(*) > 0
