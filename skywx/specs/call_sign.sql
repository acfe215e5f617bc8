-- The call sign in the column flight.
nullif(nullif(trim(flight, ' '), ''), '00000000')
