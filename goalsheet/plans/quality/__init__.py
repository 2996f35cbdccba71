"""Data quality checks for invalid, missing and duplicate records in the match and team tables."""
