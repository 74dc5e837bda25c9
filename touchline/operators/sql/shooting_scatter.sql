SELECT player_id, player_name, team, total_shots, total_xg, goals,
       greatest((SELECT max(total_xg) FROM player_shooting_stats), (SELECT max(goals) FROM player_shooting_stats)) + 0.5 AS axis_max
FROM player_shooting_stats
