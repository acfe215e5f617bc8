"""Air traffic metrics by location, time and wind conditions."""
