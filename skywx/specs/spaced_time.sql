-- The column time_text read as yyyy-MM-dd HH:mm:ss.
CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
     THEN to_timestamp(epoch(try(strptime(time_text, '%Y-%m-%d %H:%M:%S')))) END
