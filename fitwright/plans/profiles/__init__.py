"""Data profiling for the raw tables."""
