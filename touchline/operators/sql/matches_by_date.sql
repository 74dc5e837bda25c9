SELECT match_id, match_date, home_team, away_team, home_xg, away_xg, home_goals, away_goals, total_xg_diff,
       CAST(rank() OVER (ORDER BY match_date ASC NULLS LAST) AS INTEGER) AS seq FROM match_xg_summary
