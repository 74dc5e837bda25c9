, pk_violations AS (
  SELECT table_name, key_value, count(*) AS n_rows FROM (
    SELECT 'matches' AS table_name, CAST(match_id AS VARCHAR) AS key_value FROM matches
    UNION ALL SELECT 'players', CAST(player_id AS VARCHAR) FROM players
    UNION ALL SELECT 'events', event_id FROM events
    UNION ALL SELECT 'shots', event_id FROM shots
    UNION ALL SELECT 'passes', event_id FROM passes
    UNION ALL SELECT 'lineups', CAST(match_id AS VARCHAR) || '|' || CAST(player_id AS VARCHAR) FROM lineups)
  GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1),
fk_violations AS (
  SELECT table_name, column_name, key_value, count(*) AS n_rows FROM (
    SELECT 'events' AS table_name, 'match_id' AS column_name, CAST(match_id AS VARCHAR) AS key_value FROM events WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
    UNION ALL SELECT 'shots', 'match_id', CAST(match_id AS VARCHAR) FROM shots WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
    UNION ALL SELECT 'passes', 'match_id', CAST(match_id AS VARCHAR) FROM passes WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
    UNION ALL SELECT 'lineups', 'match_id', CAST(match_id AS VARCHAR) FROM lineups WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
    UNION ALL SELECT 'shots', 'event_id', event_id FROM shots WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM events WHERE event_id IS NOT NULL)
    UNION ALL SELECT 'passes', 'event_id', event_id FROM passes WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM events WHERE event_id IS NOT NULL))
  GROUP BY table_name, column_name, key_value)
SELECT table_name, row_count,
       (SELECT count(*) FROM pk_violations) + (SELECT count(*) FROM fk_violations) = 0 AS published
FROM (
SELECT 'matches' AS table_name, count(*) AS row_count FROM matches
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'events', count(*) FROM events
UNION ALL SELECT 'shots', count(*) FROM shots
UNION ALL SELECT 'passes', count(*) FROM passes
UNION ALL SELECT 'lineups', count(*) FROM lineups)
