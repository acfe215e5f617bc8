SELECT message_id, ciudad, "timestamp", measures[1] AS temperatura, measures[2] AS velocidad_viento
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(text AS DOUBLE) END
        FOR text IN json_extract_string(doc, ['temperatura', 'velocidad_viento'])
    ] AS measures
    FROM $weather_rows
)
