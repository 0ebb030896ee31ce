"""Storage layer: per-run scratch space and persistent tables."""
