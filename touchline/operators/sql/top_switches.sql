SELECT player_id, player_name, team, switches FROM player_passing_stats ORDER BY switches DESC, player_id NULLS FIRST, player_name NULLS FIRST, team NULLS FIRST LIMIT 15
