SELECT feed_id, to_timestamp(floor(epoch(aviation_time) / 300) * 300 - earlier_s) AS window_start,
       count(*) AS reports, count(DISTINCT $call_sign) AS flights, count(*) FILTER (alt_baro < 10000) AS low_reports
FROM $timely_reports, unnest([0, 300, 600]) AS windows(earlier_s)
GROUP BY ALL
