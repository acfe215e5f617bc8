SELECT call_sign, min(aviation_time) OVER aircraft AS first_seen, aviation_time AS last_seen,
       count(*) OVER aircraft AS reports, lat, lon, alt_baro, category
FROM (SELECT *, $call_sign AS call_sign FROM $reports)
WHERE call_sign IS NOT NULL AND aviation_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
WINDOW aircraft AS (PARTITION BY call_sign)
QUALIFY row_number() OVER (aircraft ORDER BY aviation_time DESC, ingest_time DESC, line_id DESC, ac_index DESC) = 1
