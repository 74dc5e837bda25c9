SELECT table_name, column_name, key_value, count(*) AS n_rows FROM (
  SELECT 'events' AS table_name, 'match_id' AS column_name, CAST(match_id AS VARCHAR) AS key_value FROM events WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
  UNION ALL SELECT 'shots', 'match_id', CAST(match_id AS VARCHAR) FROM shots WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
  UNION ALL SELECT 'passes', 'match_id', CAST(match_id AS VARCHAR) FROM passes WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
  UNION ALL SELECT 'lineups', 'match_id', CAST(match_id AS VARCHAR) FROM lineups WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
  UNION ALL SELECT 'shots', 'event_id', event_id FROM shots WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM events WHERE event_id IS NOT NULL)
  UNION ALL SELECT 'passes', 'event_id', event_id FROM passes WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM events WHERE event_id IS NOT NULL))
GROUP BY table_name, column_name, key_value
