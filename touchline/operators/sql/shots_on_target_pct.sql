SELECT player_id, player_name, team, shots_on_target, total_shots,
       (2 * 100 * shots_on_target * 10 + total_shots) // NULLIF(2 * total_shots, 0) / 10.0 AS shots_on_target_pct
FROM player_shooting_stats
