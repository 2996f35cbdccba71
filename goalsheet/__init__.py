"""Football results analytics on PySpark."""
