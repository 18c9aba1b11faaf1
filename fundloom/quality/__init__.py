"""Read-only profiling and data quality checks for raw data."""
