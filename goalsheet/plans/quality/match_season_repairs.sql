SELECT * FROM season_repairs
