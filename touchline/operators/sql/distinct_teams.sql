SELECT DISTINCT team FROM player_shooting_stats WHERE team IS NOT NULL ORDER BY team
