"""Data sources and sinks: feeds, Parquet layers, object stores and JDBC."""
