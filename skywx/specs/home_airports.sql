-- The home airports; ties go to the higher turn.
SELECT ciudad, lat::DOUBLE AS lat, lon::DOUBLE AS lon, turn
FROM (VALUES ('Barcelona', 41.9774, 2.08, 1), ('Girona', 41.9028, 2.8214, 2), ('Tarragona', 41.1184, 1.25, 3))
    AS home(ciudad, lat, lon, turn)
