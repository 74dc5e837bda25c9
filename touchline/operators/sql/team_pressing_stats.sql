SELECT * FROM team_pressing_stats
