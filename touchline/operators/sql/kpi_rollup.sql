, season_rows AS (
  SELECT m.competition, m.season, s.team, count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals, round(sum(xg), 2) AS total_xg,
         count(DISTINCT s.match_id) AS matches_played, NULL AS completed, NULL AS passes
  FROM shots s JOIN matches m ON m.match_id = s.match_id
  GROUP BY m.competition, m.season, s.player_id, s.player_name, s.team
  UNION ALL
  SELECT m.competition, m.season, p.team, NULL, NULL, NULL, count(*) FILTER (WHERE pass_outcome IS NULL), count(*)
  FROM passes p JOIN matches m ON m.match_id = p.match_id
  GROUP BY m.competition, m.season, p.player_id, p.player_name, p.team),
levels AS (
  SELECT CASE grouping(competition, season, team) WHEN 7 THEN 'overall' WHEN 3 THEN 'competition' WHEN 1 THEN 'season'
              WHEN 6 THEN 'team' ELSE 'team_season' END AS level, competition, season, team,
         coalesce(sum(goals), 0) AS goals, coalesce(sum(total_xg), 0) AS total_xg, coalesce(sum(matches_played), 0) AS player_matches,
         sum(completed) AS completed, sum(passes) AS passes
  FROM season_rows
  GROUP BY GROUPING SETS ((), (competition), (competition, season), (team), (competition, season, team))
  HAVING count(*) > 0)
SELECT level, competition, season, team, goals, total_xg, player_matches,
       CAST(goals AS DOUBLE) / nullif(player_matches, 0) AS goals_per_match,
       CAST(total_xg AS DOUBLE) / nullif(player_matches, 0) AS xg_per_match,
       goals - total_xg AS xg_overperformance,
       100 * CAST(completed AS DOUBLE) / nullif(passes, 0) AS pass_completion_pct
FROM levels
