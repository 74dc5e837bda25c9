SELECT e.event_id, e.match_id, e."index", e.event_type, e.team, e.player_id, e.location_x, e.location_y,
       s.xg, s.shot_outcome, p.pass_length, p.pass_recipient, p.pass_outcome
FROM events e
LEFT JOIN (SELECT DISTINCT ON (event_id) * FROM shots) s ON s.event_id = e.event_id
LEFT JOIN (SELECT DISTINCT ON (event_id) * FROM passes) p ON p.event_id = e.event_id
