SELECT call_sign, aviation_time, line_id, ac_index, lat, lon, alt_baro, category, ingest_time
FROM (SELECT *, $call_sign AS call_sign FROM $reports) ANTI JOIN $identified USING (call_sign, aviation_time)
WHERE call_sign IS NOT NULL AND aviation_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_sign, aviation_time ORDER BY ingest_time, line_id, ac_index) = 1
