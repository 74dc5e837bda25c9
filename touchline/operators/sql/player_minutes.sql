SELECT match_id, player_id, player_name, team, started, minutes FROM player_minutes
