"""Data sources and sinks: Parquet tables, CSV deliveries and SQL databases."""
