WITH steps AS $steps,
turns AS (
    SELECT *, coalesce(course - lag(course) OVER (PARTITION BY call_sign, start_time ORDER BY place), 0) AS change,
           change - 360 * ceil((change - 180) / 360) AS turn
    FROM steps
    WHERE step_km BETWEEN 0.5 AND 30 AND climb_ft IS NOT NULL
),
swings AS (
    SELECT call_sign, start_time, count(*) AS counted_steps, max(total) - min(total) AS swing_deg
    FROM (SELECT *, sum(turn) OVER (PARTITION BY call_sign, start_time ORDER BY place) AS total FROM turns)
    GROUP BY ALL
)
SELECT call_sign, start_time, ciudad AS last_city, counted_steps, swing_deg
FROM swings JOIN steps USING (call_sign, start_time)
WHERE place = leg_positions AND swing_deg >= 330
