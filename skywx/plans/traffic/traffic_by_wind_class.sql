WITH slots AS (
    SELECT *, CASE WHEN velocidad_viento < 20 THEN 'light' WHEN velocidad_viento < 40 THEN 'moderate' ELSE 'high' END
                  AS wind_class
    FROM $current_readings
    WHERE velocidad_viento IS NOT NULL
),
seen AS (
    SELECT DISTINCT wind_class, category, reading_id, call_sign
    FROM slots s JOIN $identified p ON s.ciudad = p.ciudad AND $delta_t BETWEEN 0 AND 899
)
SELECT wind_class, category, slots,
       (SELECT count(*) FROM seen WHERE seen.wind_class = w.wind_class AND seen.category = c.category) AS flights,
       (SELECT count(*) FROM seen WHERE seen.wind_class = w.wind_class AND seen.category = c.category) / slots
           AS flights_per_slot
FROM (SELECT wind_class, count(*) AS slots FROM slots GROUP BY wind_class) w,
     (SELECT DISTINCT category FROM aircraft_positions WHERE category IS NOT NULL) c
