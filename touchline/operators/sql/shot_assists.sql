, related AS (
  SELECT match_id, event_id, team, "index", player_id, player_name, coalesce(TRY_CAST(json_extract(doc, '$.related_events') AS VARCHAR[]), []) AS ids
  FROM events_wide),
linked AS (
  SELECT s.match_id, s.event_id, p.event_id AS pass_event_id, p.player_id AS passer_id, p.player_name AS passer_name, pass_through_ball,
         row_number() OVER (PARTITION BY s.match_id, s.event_id ORDER BY p."index" DESC, p.event_id DESC) AS place
  FROM shots
  JOIN related s USING (match_id, event_id)
  JOIN related p ON p.match_id = s.match_id AND p.team = s.team AND p."index" < s."index"
                AND (list_contains(s.ids, p.event_id) OR list_contains(p.ids, s.event_id))
  JOIN passes ON passes.match_id = p.match_id AND passes.event_id = p.event_id)
SELECT s.event_id, s.match_id, s.team, s.player_id, s.player_name, s.xg, s.shot_outcome, pass_event_id, passer_id, passer_name,
       l.pass_through_ball
FROM shots s LEFT JOIN linked l ON l.match_id = s.match_id AND l.event_id = s.event_id AND place = 1
