-- The UTC date of aviation_time.
(aviation_time AT TIME ZONE 'UTC')::DATE
