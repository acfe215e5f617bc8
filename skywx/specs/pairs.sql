-- The banded join of the archives.
SELECT p.*, r.reading_id, r.weather_time, r.temperatura, r.velocidad_viento, r.ingest_time AS reading_arrival,
       $delta_t AS deltaT
FROM aircraft_positions p JOIN weather_readings r ON p.ciudad = r.ciudad AND $delta_t BETWEEN -1800 AND 60
