-- The polled cities with numeric coordinates.
SELECT ciudad, latitud::DOUBLE AS lat, longitud::DOUBLE AS lon FROM poll_cities
