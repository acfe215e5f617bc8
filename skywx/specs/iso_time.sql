-- The column time_text read as yyyy-MM-ddTHH:mm.
CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d')
     THEN to_timestamp(epoch(try(strptime(time_text, '%Y-%m-%dT%H:%M')))) END
