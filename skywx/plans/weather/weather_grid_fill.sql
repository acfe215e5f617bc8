WITH readings AS $current_readings,
spans AS (
    SELECT ciudad, ceil(epoch(min(weather_time)) / 900)::BIGINT * 900 AS first_s,
           epoch(max(weather_time))::BIGINT AS last_s
    FROM readings
    GROUP BY ciudad
),
slots AS (SELECT ciudad, to_timestamp(unnest(generate_series(first_s, last_s, 900))) AS slot_time FROM spans)
SELECT s.ciudad, slot_time,
       CASE WHEN slot_time = weather_time THEN 'observed'
            WHEN epoch(slot_time) - epoch(weather_time) <= 1800 THEN 'carried'
            ELSE 'missing' END AS fill_state,
       (epoch(slot_time) - epoch(weather_time))::BIGINT AS age_s,
       CASE WHEN age_s <= 1800 THEN temperatura END AS temperatura,
       CASE WHEN age_s <= 1800 THEN velocidad_viento END AS velocidad_viento
FROM slots s ASOF JOIN readings r ON s.ciudad = r.ciudad AND slot_time >= weather_time
