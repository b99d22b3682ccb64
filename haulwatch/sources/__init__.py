"""Data sources and sinks: the message broker, Parquet tables and the catalog."""
