-- The banded join of the captures at the home cities.
SELECT ciudad, "timestamp", temperatura, velocidad_viento, weather_time, flight, lat, lon, alt_baro, category, "now",
       distance_to_barcelona, distance_to_girona, distance_to_tarragona, aviation_time, $delta_t AS deltaT
FROM $home_reports JOIN $weather_rows USING (ciudad)
WHERE $delta_t BETWEEN -1800 AND 60
