"""Data sources and sinks: Parquet directories, the warehouse, raw logs and relational databases."""
