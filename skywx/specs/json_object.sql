-- The column text as JSON if it holds one complete object.
CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END
