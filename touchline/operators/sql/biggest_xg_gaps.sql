SELECT match_id, match_date, home_team, away_team, home_xg, away_xg, home_goals, away_goals, total_xg_diff
FROM match_xg_summary ORDER BY abs(total_xg_diff) DESC NULLS FIRST, match_id LIMIT 10
