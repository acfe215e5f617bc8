SELECT message_id, field, ciudad, json_extract_string(doc, field) AS raw_text,
       CASE WHEN regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(raw_text AS DOUBLE) END AS lenient_value
FROM $weather_rows, (VALUES ('temperatura'), ('velocidad_viento')) AS measures(field)
WHERE json_type(doc, field) = 'VARCHAR'
