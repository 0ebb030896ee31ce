"""Analytics and arrest prediction on police incident reports, as PySpark jobs."""
