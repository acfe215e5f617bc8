SELECT feed, to_timestamp(floor(epoch(ingest_time) / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay > allowed) AS delayed,
       count(*) FILTER (delay <= allowed) AS timely, count(*) FILTER (delay < 0) AS early,
       max(delay)::BIGINT AS max_delay_s
FROM (
    SELECT 'weather' AS feed, ingest_time, floor(epoch(ingest_time)) - epoch(weather_time) AS delay, 1800 AS allowed
    FROM $weather_rows
    UNION ALL
    SELECT 'flights', ingest_time, floor(epoch(ingest_time)) - epoch(aviation_time), 60 FROM $envelopes
)
GROUP BY ALL
