WITH reports AS (
    SELECT *, coalesce(epoch(aviation_time) - epoch(lag(aviation_time) OVER in_order) > 300, true) AS opens
    FROM (SELECT $call_sign AS call_sign, aviation_time, alt_baro FROM $timely_reports)
    WHERE call_sign IS NOT NULL
    WINDOW in_order AS (PARTITION BY call_sign ORDER BY aviation_time)
)
SELECT call_sign, min(aviation_time) AS first_seen, max(aviation_time) AS last_seen, count(*) AS reports,
       first(alt_baro ORDER BY aviation_time DESC, alt_baro DESC NULLS LAST) AS last_alt,
       coalesce(last_alt >= 3000, false) AS lost_airborne
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY call_sign ORDER BY aviation_time) AS session FROM reports)
GROUP BY call_sign, session
