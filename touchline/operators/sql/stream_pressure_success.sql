SELECT * FROM team_match_pressing
