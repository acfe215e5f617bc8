-- Seconds from a row's weather to its aircraft.
epoch(aviation_time) - epoch(weather_time)
