-- Weather responses with their current weather.
SELECT *, coalesce($iso_time, $spaced_time) AS weather_time
FROM (
    SELECT response_id, ciudad, polled_at, status,
           coalesce(status = 200 AND json_type(doc, 'current_weather') = 'OBJECT', false) AS good,
           json_extract_string(doc, '/current_weather/time') AS time_text,
           try_cast(json_extract(doc, '/current_weather/temperature')::VARCHAR AS DOUBLE) AS temperatura,
           try_cast(json_extract(doc, '/current_weather/windspeed')::VARCHAR AS DOUBLE) AS velocidad_viento
    FROM (SELECT *, $json_object AS doc FROM (SELECT *, body AS text FROM weather_responses))
)
