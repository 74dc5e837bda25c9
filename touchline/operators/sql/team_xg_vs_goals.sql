SELECT team, sum(xg) AS xg, coalesce(sum(goals), 0) AS goals FROM (
  SELECT home_team AS team, home_xg AS xg, home_goals AS goals FROM match_xg_summary
  UNION ALL SELECT away_team, away_xg, away_goals FROM match_xg_summary)
WHERE team IS NOT NULL GROUP BY team ORDER BY xg DESC
