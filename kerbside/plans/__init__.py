"""Jobs and named queries over the meter tables."""
