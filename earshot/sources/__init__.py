"""Data sources and sinks: Parquet tables, CSV exports, scratch storage and versioned stores."""
