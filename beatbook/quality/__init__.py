"""Data quality checks for exports and tables: profiling, validation and count reconciliation."""
