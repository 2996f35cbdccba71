"""Data ingestion: CSV loads, change feeds and derived tables."""
