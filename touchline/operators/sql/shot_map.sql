, busiest AS (
  SELECT player_name FROM shots WHERE player_name IS NOT NULL
  GROUP BY player_name ORDER BY count(*) DESC, player_name LIMIT 1)
SELECT s.event_id, s.player_name, m.match_date, s.minute, s.location_x, s.location_y, s.xg,
       s.shot_outcome, s.shot_technique, s.shot_body_part, m.home_team || ' vs ' || m.away_team AS match
FROM shots s JOIN matches m ON m.match_id = s.match_id
WHERE s.player_name = (SELECT player_name FROM busiest)
