SELECT 'player_shooting_stats' AS view_name, count(*) AS row_count FROM player_shooting_stats
UNION ALL SELECT 'player_passing_stats', count(*) FROM player_passing_stats
UNION ALL SELECT 'team_pressing_stats', count(*) FROM team_pressing_stats
UNION ALL SELECT 'match_xg_summary', count(*) FROM match_xg_summary
UNION ALL SELECT 'top_chance_creators', count(*) FROM top_chance_creators
