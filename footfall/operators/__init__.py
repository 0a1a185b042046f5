"""Metrics, data quality checks and generators, each implemented as a DataFrame transformation."""
