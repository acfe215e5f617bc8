WITH airborne AS (SELECT *, epoch(aviation_time) AS second FROM $track_points WHERE alt_baro BETWEEN 3000 AND 60000)
SELECT call_sign_a, call_sign_b, $flight_date AS encounter_date, count(*) AS close_pairs,
       min(aviation_time) AS first_time, min(km) AS min_km, min(alt_gap) AS min_alt_gap
FROM (
    SELECT a.call_sign AS call_sign_a, b.call_sign AS call_sign_b, $km AS km,
           least(a.aviation_time, b.aviation_time) AS aviation_time, abs(a.alt_baro - b.alt_baro) AS alt_gap
    FROM airborne a JOIN airborne b ON b.second BETWEEN a.second - 10 AND a.second + 10
)
WHERE call_sign_a < call_sign_b AND alt_gap < 1000 AND km < 5
GROUP BY ALL
