"""Output sinks with idempotent writes to CSV and Parquet directories."""
