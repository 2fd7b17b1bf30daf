"""Table schemas, readers and partitioned Parquet sinks."""
