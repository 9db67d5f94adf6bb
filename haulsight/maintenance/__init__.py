"""Incremental maintenance of stored tables as corrections arrive."""
