SELECT team, coalesce(sum(goals), 0) - coalesce(sum(total_xg), 0) AS xg_overperformance FROM player_shooting_stats GROUP BY team
