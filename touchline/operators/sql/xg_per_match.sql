SELECT team, CAST(sum(total_xg) AS DOUBLE) / NULLIF(sum(matches_played), 0) AS xg_per_match FROM player_shooting_stats GROUP BY team
