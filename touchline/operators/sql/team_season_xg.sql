SELECT competition, season, team, count(*) AS matches, sum(gf) AS goals_for, sum(ga) AS goals_against,
       sum(xf) AS xg_for, sum(xa) AS xg_against FROM (
  SELECT competition, season, home_team AS team, home_goals AS gf, away_goals AS ga, home_xg AS xf, away_xg AS xa
  FROM match_xg_summary WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
  UNION ALL
  SELECT competition, season, away_team, away_goals, home_goals, away_xg, home_xg
  FROM match_xg_summary WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL)
WHERE team IS NOT NULL GROUP BY competition, season, team
