SELECT player_id, player_name, team, total_passes, completed_passes, completion_rate_pct FROM player_passing_stats WHERE total_passes >= 50 ORDER BY completion_rate_pct DESC NULLS FIRST, player_id NULLS FIRST, player_name NULLS FIRST, team NULLS FIRST LIMIT 10
