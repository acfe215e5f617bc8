SELECT line_id, feed_id, doc IS NOT NULL AS readable,
       json_extract_string(doc, 'ctime') AS ctime, json_extract_string(doc, 'msg') AS msg, "now",
       try_cast(json_extract(doc, 'ptime')::VARCHAR AS DOUBLE) AS ptime,
       try_cast(json_extract(doc, 'total')::VARCHAR AS DOUBLE) AS total,
       len(ac)::INT AS aircraft, total = len(ac) AS count_matches
FROM $envelopes
