SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset, max(topic_offset) + 1 AS next_offset,
       count(*) - count(DISTINCT topic_offset) AS repeated, sum(skipped)::BIGINT AS missing,
       count(*) FILTER (skipped > 0) AS gaps, max(skipped) AS largest_gap
FROM (
    SELECT *, greatest(topic_offset - lag(topic_offset) OVER in_order - 1, 0) AS skipped
    FROM weather_messages
    WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
GROUP BY topic_partition
