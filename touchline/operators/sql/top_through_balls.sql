SELECT player_id, player_name, team, through_balls FROM player_passing_stats ORDER BY through_balls DESC, player_id NULLS FIRST, player_name NULLS FIRST, team NULLS FIRST LIMIT 15
