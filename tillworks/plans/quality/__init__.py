"""Data quality checks and profiling for the source tables."""
