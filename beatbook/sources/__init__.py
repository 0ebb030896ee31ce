"""Incident data sources: Parquet tables, CSV exports and synthetic data."""
