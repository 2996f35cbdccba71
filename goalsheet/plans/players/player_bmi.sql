SELECT * FROM measured_players
