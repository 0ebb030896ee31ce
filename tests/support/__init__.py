"""Synthetic data and pure-Python reference implementations for the tests."""
