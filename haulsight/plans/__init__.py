"""Batch pipeline stages from raw CSV files to dashboard exports, and their orchestration."""
