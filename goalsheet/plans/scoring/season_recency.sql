SELECT season, number AS rank_season FROM season_numbers
