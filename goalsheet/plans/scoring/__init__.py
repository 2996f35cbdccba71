"""Goals per team: totals, leaderboards, all-time top scorers and trends."""
