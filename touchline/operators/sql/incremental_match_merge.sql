SELECT event_id, match_id, "index", event_type, team, player_id, outcome FROM events
