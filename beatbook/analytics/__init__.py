"""Incident analytics by type, location, time and arrest rate."""
