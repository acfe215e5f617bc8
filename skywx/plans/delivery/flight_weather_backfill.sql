SELECT position_id, reading_id, $flight_date AS flight_date, ciudad, flight, lat, lon, alt_baro, category,
       aviation_time, weather_time, temperatura, velocidad_viento, deltaT
FROM $pairs
