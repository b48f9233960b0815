"""Data sources and sinks: CSV log files, Parquet exports and the log store."""
