"""Data sources and sinks: schemas, CSV extracts and tables partitioned by month."""
