"""Join aircraft reports with weather data on Spark, in streaming and batch mode."""
