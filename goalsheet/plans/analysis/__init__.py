"""The full league, player and team analysis as a single resumable pipeline."""
