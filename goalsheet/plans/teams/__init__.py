"""Team analytics across leagues and seasons: history, opponents, style and identity."""
