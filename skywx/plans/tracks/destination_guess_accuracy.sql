WITH points AS $airport_points
SELECT (floor((epoch(p.end_time) - epoch(p.aviation_time)) / 300) * 5)::INT AS minutes_left, count(*) AS positions,
       count(*) FILTER (p.airport_city = landing.airport_city) AS correct, correct / positions AS accuracy
FROM points p JOIN points landing USING (call_sign, start_time)
WHERE landing.place = landing.leg_positions AND landing.at_airport
GROUP BY minutes_left
