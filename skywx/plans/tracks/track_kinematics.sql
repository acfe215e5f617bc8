SELECT position_id, call_sign, aviation_time, gap_s::BIGINT AS step_s, step_km, step_km / gap_s * 3600 AS speed_kmh,
       CASE WHEN step_km >= 0.1 THEN course END AS course_deg, climb_ft / gap_s * 60 AS climb_fpm,
       speed_kmh > 1300 AS is_jump
FROM $steps
WHERE place > 1
