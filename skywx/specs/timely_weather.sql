-- Weather that arrived within half an hour.
SELECT * FROM $weather_rows WHERE floor(epoch(ingest_time)) - epoch(weather_time) <= 1800
