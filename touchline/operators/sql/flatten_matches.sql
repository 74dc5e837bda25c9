SELECT * FROM matches
