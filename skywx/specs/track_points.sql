-- One usable position per call sign and second, with its leg and its place in it.
SELECT *, row_number() OVER (leg ORDER BY aviation_time) AS place, count(*) OVER leg AS leg_positions,
       max(aviation_time) OVER leg AS end_time
FROM (
    SELECT *, max(CASE WHEN coalesce(gap_s > 600, true) THEN aviation_time END)
                  OVER (PARTITION BY call_sign ORDER BY aviation_time) AS start_time
    FROM (
        SELECT *, epoch(aviation_time) - epoch(lag(aviation_time) OVER track) AS gap_s
        FROM (
            SELECT * FROM $identified
            WHERE abs(lat) <= 90 AND abs(lon) <= 180
            QUALIFY row_number() OVER (PARTITION BY call_sign, aviation_time ORDER BY position_id) = 1
        )
        WINDOW track AS (PARTITION BY call_sign ORDER BY aviation_time)
    )
)
WINDOW leg AS (PARTITION BY call_sign, start_time)
