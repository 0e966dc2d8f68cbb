"""Data quality checks for source data and the tables loaded from it."""
