"""Column expressions for arithmetic, dates, CSV parsing and the twelve risk scores."""
