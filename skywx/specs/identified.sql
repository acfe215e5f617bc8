-- Positions with a call sign and a time.
SELECT *, $call_sign AS call_sign FROM aircraft_positions WHERE $call_sign IS NOT NULL AND aviation_time IS NOT NULL
