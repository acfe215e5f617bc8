-- Initial bearing in degrees from the row called a to the row called b.
(360 + degrees(atan2(
    sin(radians(b.lon - a.lon)) * cos(radians(b.lat)),
    cos(radians(a.lat)) * sin(radians(b.lat)) - sin(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon - a.lon))
))) % 360
