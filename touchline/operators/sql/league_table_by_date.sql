, sides AS (
  SELECT competition, season, match_date, home_team, away_team, home_score, away_score FROM matches
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
results AS (
  SELECT competition, season, match_date, home_team AS team, home_score AS scored, away_score AS conceded FROM sides
  UNION ALL SELECT competition, season, match_date, away_team, away_score, home_score FROM sides),
dates AS (SELECT DISTINCT competition, season, match_date FROM results),
standings AS (
  SELECT d.competition, d.season, d.match_date, r.team, count(*) AS played,
         sum(CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END) AS points,
         sum(scored - conceded) AS goal_difference, sum(scored) AS goals_for
  FROM dates d JOIN results r ON r.competition IS NOT DISTINCT FROM d.competition AND r.season IS NOT DISTINCT FROM d.season
                              AND r.match_date <= d.match_date
  GROUP BY ALL)
SELECT competition, season, match_date, team,
       rank() OVER (PARTITION BY competition, season, match_date ORDER BY points DESC, goal_difference DESC, goals_for DESC) AS place,
       played, points, goal_difference, goals_for
FROM standings
