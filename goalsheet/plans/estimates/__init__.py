"""Approximate distinct counts from compact, mergeable sketches."""
