-- How often flights passed from one city with an airport to another.
SELECT source, ciudad AS target, count(*) AS weight
FROM (
    SELECT *, lag(ciudad) OVER track AS source, epoch(aviation_time) - epoch(lag(aviation_time) OVER track) AS gap_s
    FROM (
        SELECT * FROM $identified
        WHERE ciudad IN (SELECT ciudad FROM airports)
        QUALIFY row_number() OVER (PARTITION BY call_sign, aviation_time ORDER BY position_id) = 1
    )
    WINDOW track AS (PARTITION BY call_sign ORDER BY aviation_time)
)
WHERE gap_s <= 600 AND source <> ciudad
GROUP BY ALL
