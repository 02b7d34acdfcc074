"""Where results go: CSV snapshots, Parquet tables and archives, topics, metrics."""
