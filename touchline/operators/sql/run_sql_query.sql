SELECT player_name, team, total_xg, goals, goals_minus_xg
FROM player_shooting_stats
ORDER BY total_xg DESC NULLS FIRST, player_id NULLS FIRST, player_name NULLS FIRST, team NULLS FIRST
LIMIT 10
