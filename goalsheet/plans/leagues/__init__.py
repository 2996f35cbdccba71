"""League and season reports: coverage, goals, results and standings."""
