"""Keep stored tables in sync with reloads and the change feed."""
