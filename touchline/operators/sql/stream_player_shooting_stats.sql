SELECT player_id, player_name, team, matches_played, total_shots, shots_on_target, goals, total_xg FROM player_shooting_stats
