"""Arrest models: splits, features, training, tuning, validation and explanation."""
