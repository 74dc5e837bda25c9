SELECT team, sum(goals) / NULLIF(sum(matches_played), 0) AS goals_per_match FROM player_shooting_stats GROUP BY team
