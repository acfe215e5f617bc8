-- One row per aircraft in a feed line.
SELECT * EXCLUDE (report),
       json_extract_string(report, 'flight') AS flight,
       try_cast(json_extract(report, 'lat')::VARCHAR AS DOUBLE) AS lat,
       try_cast(json_extract(report, 'lon')::VARCHAR AS DOUBLE) AS lon,
       try_cast(json_extract(report, 'alt_baro')::VARCHAR AS DOUBLE) AS alt_baro,
       json_extract_string(report, 'category') AS category
FROM (
    SELECT line_id, feed_id, ingest_time, "now", aviation_time,
           (generate_subscripts(ac, 1) - 1)::INT AS ac_index, unnest(ac) AS report
    FROM $envelopes
)
