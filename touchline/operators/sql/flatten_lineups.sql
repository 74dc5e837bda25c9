SELECT * FROM lineups
