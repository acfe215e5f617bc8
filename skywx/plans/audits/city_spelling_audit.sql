WITH listed AS (SELECT ciudad FROM airports UNION SELECT ciudad FROM poll_cities),
used AS (SELECT ciudad FROM aircraft_positions UNION SELECT ciudad FROM weather_readings EXCEPT SELECT * FROM listed)
SELECT ciudad,
       (SELECT min(l.ciudad) FROM listed l
        WHERE lower(trim(l.ciudad, ' ')) = lower(trim(u.ciudad, ' '))) AS likely_city,
       (SELECT count(*) FROM aircraft_positions p WHERE p.ciudad = u.ciudad) AS positions,
       (SELECT count(*) FROM weather_readings r WHERE r.ciudad = u.ciudad) AS readings
FROM used u
WHERE ciudad IS NOT NULL
