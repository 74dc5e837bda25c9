SELECT event_id, match_id, "index", period, minute, team, player_id FROM events WHERE event_type = 'Pressure'
