WITH forms AS (
    SELECT feed, coalesce($spaced_time, $iso_time, $epoch_time) AS event_time,
           CASE WHEN time_text IS NULL THEN 'missing'
                WHEN $spaced_time IS NOT NULL THEN 'date_space_seconds'
                WHEN $iso_time IS NOT NULL THEN 'iso_minutes'
                WHEN $epoch_time IS NOT NULL THEN 'epoch_millis'
                ELSE 'other' END AS time_form
    FROM (
        SELECT 'weather' AS feed, time_text FROM $weather_rows WHERE doc IS NOT NULL
        UNION ALL
        SELECT 'flights', time_text FROM $envelopes WHERE doc IS NOT NULL
    )
)
SELECT feed, time_form, count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM forms
GROUP BY feed, time_form
