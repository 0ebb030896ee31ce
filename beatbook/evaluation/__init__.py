"""Metrics for evaluating model scores and predictions against the true labels."""
