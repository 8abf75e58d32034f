"""Data sources and sinks: Parquet directories, database tables and the sales generator."""
