"""Explicit schemas for the wire formats and stored tables. Schema inference is never used."""

from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

# JSON payload schemas. Field names and types match those sent by the producers.
WEATHER_MESSAGE = (
    StructType()
    .add("ciudad", StringType())
    .add("timestamp", StringType())
    .add("temperatura", DoubleType())
    .add("velocidad_viento", DoubleType())
)
AIRCRAFT = (
    StructType()
    .add("flight", StringType())
    .add("lat", DoubleType())
    .add("lon", DoubleType())
    .add("alt_baro", DoubleType())
    .add("category", StringType())
)
FLIGHT_ENVELOPE = (
    StructType()
    .add("ac", ArrayType(AIRCRAFT))
    .add("ctime", StringType())
    .add("msg", StringType())
    .add("now", StringType())
    .add("ptime", DoubleType())
    .add("total", DoubleType())
)
WEATHER_RESPONSE = StructType().add(
    "current_weather",
    StructType()
    .add("time", StringType())
    .add("temperature", DoubleType())
    .add("windspeed", DoubleType()),
)

MEASURES = ("temperatura", "velocidad_viento")

TABLES = {
    "weather_responses": "response_id BIGINT, ciudad STRING, polled_at TIMESTAMP, status INT, body STRING",
    "weather_messages": (
        "message_id BIGINT, topic_partition INT, topic_offset BIGINT, ingest_time TIMESTAMP, value BINARY"
    ),
    "flight_messages": "line_id BIGINT, feed_id BIGINT, ingest_time TIMESTAMP, value STRING",
    "weather_readings": (
        "reading_id BIGINT, ciudad STRING, weather_time TIMESTAMP, temperatura DOUBLE, "
        "velocidad_viento DOUBLE, ingest_time TIMESTAMP"
    ),
    "aircraft_positions": (
        "position_id BIGINT, ciudad STRING, flight STRING, lat DOUBLE, lon DOUBLE, alt_baro DOUBLE, "
        "category STRING, aviation_time TIMESTAMP, ingest_time TIMESTAMP"
    ),
    "aircraft_distances": (
        "id_aeronave BIGINT, latitud DOUBLE, longitud DOUBLE, barcelona_distance DOUBLE, "
        "girona_distance DOUBLE, tarragona_distance DOUBLE"
    ),
    "airports": "airport_id BIGINT, ciudad STRING, lat DOUBLE, lon DOUBLE",
    "poll_cities": "ciudad STRING, latitud STRING, longitud STRING",
    "runways": "runway_id BIGINT, airport_id BIGINT, heading_deg DOUBLE",
    "airport_winds": (
        "wind_id BIGINT, airport_id BIGINT, wind_time TIMESTAMP, direction_deg DOUBLE, velocidad_viento DOUBLE"
    ),
    "radar_points": (
        "point_id BIGINT, airport_id BIGINT, track_id BIGINT, point_time TIMESTAMP, lat DOUBLE, lon DOUBLE, "
        "height_ft DOUBLE"
    ),
}
