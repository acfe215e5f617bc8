-- The column time_text read as epoch milliseconds.
CASE WHEN regexp_full_match(time_text, '\d{13}') THEN to_timestamp(try_cast(time_text AS BIGINT) // 1000) END
