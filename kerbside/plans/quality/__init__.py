"""Data quality checks, profiling, audits and the data catalog."""
