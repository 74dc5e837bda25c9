SELECT * FROM player_shooting_stats
