"""Table readers and writers: Parquet snapshots, CSV files and JSON payloads."""
