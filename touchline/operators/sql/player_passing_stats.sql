SELECT * FROM player_passing_stats
