SELECT feed_id, lag(aviation_time) OVER (PARTITION BY feed_id ORDER BY aviation_time) AS last_seen,
       aviation_time AS next_seen, (epoch(next_seen) - epoch(last_seen))::BIGINT AS gap_s
FROM $envelopes
WHERE ac IS NOT NULL AND aviation_time IS NOT NULL
QUALIFY gap_s > 180
