SELECT 'matches' AS table_name, count(*) AS row_count FROM matches
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'events', count(*) FROM events
UNION ALL SELECT 'shots', count(*) FROM shots
UNION ALL SELECT 'passes', count(*) FROM passes
UNION ALL SELECT 'lineups', count(*) FROM lineups
