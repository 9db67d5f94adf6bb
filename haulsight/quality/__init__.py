"""Source data profiling and reports on the rows and keys that fail data quality checks."""
