"""Reading input tables and files, and storing results."""
