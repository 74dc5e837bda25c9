SELECT table_name, key_value, count(*) AS n_rows FROM (
  SELECT 'matches' AS table_name, CAST(match_id AS VARCHAR) AS key_value FROM matches
  UNION ALL SELECT 'players', CAST(player_id AS VARCHAR) FROM players
  UNION ALL SELECT 'events', event_id FROM events
  UNION ALL SELECT 'shots', event_id FROM shots
  UNION ALL SELECT 'passes', event_id FROM passes
  UNION ALL SELECT 'lineups', CAST(match_id AS VARCHAR) || '|' || CAST(player_id AS VARCHAR) FROM lineups)
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
