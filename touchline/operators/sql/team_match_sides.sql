SELECT match_id, 'home' AS side, home_team AS team, home_xg AS xg, home_goals AS goals FROM match_xg_summary
UNION ALL
SELECT match_id, 'away', away_team, away_xg, away_goals FROM match_xg_summary
