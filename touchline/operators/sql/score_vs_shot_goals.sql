SELECT match_id, home_score, away_score, home_shot_goals, away_shot_goals,
       home_shot_goals = home_score AND away_shot_goals = away_score AS agrees
FROM (
  SELECT m.match_id, m.home_score, m.away_score,
    (SELECT count(*) FROM shots s JOIN events e ON e.event_id = s.event_id AND e.match_id = s.match_id
     WHERE s.match_id = m.match_id AND s.shot_outcome = 'Goal' AND s.team = m.home_team
       AND (e.period IS NULL OR e.period <> 5)) AS home_shot_goals,
    (SELECT count(*) FROM shots s JOIN events e ON e.event_id = s.event_id AND e.match_id = s.match_id
     WHERE s.match_id = m.match_id AND s.shot_outcome = 'Goal' AND s.team = m.away_team
       AND (e.period IS NULL OR e.period <> 5)) AS away_shot_goals
  FROM matches m WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL)
