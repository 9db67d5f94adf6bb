"""Readers and writers for Parquet inputs, raw CSV deliveries, the warehouse and CSV exports."""
