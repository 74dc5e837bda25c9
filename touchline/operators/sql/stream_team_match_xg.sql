SELECT * FROM team_match_xg
