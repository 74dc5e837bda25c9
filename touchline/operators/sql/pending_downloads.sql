, seasons AS (
  SELECT DISTINCT CAST(competition_id AS BIGINT) AS competition_id, CAST(season_id AS BIGINT) AS season_id,
         'matches/' || CAST(competition_id AS BIGINT) || '/' || CAST(season_id AS BIGINT) || '.json' AS file_name
  FROM competitions),
listed AS (
  SELECT DISTINCT a.file_name, TRY_CAST(json_extract(a.doc, '$.match_id') AS BIGINT) AS match_id
  FROM (SELECT file_name, landed_at, element, CASE WHEN ok THEN doc END AS doc FROM ma_all) a
  JOIN ma_cur c ON a.file_name = c.file_name AND a.landed_at = c.cur
  WHERE TRY_CAST(json_extract(a.doc, '$.match_id') AS BIGINT) IS NOT NULL),
needed AS (
  SELECT 'competitions.json' AS path, 'competitions' AS kind, NULL::BIGINT AS competition_id, NULL::BIGINT AS season_id
  UNION ALL SELECT file_name, 'matches', competition_id, season_id FROM seasons
  UNION ALL SELECT 'events/' || l.match_id || '.json', 'events', s.competition_id, s.season_id
    FROM listed l JOIN seasons s ON s.file_name = l.file_name
  UNION ALL SELECT 'lineups/' || l.match_id || '.json', 'lineups', s.competition_id, s.season_id
    FROM listed l JOIN seasons s ON s.file_name = l.file_name)
SELECT DISTINCT ON (path) path, kind, competition_id, season_id
FROM needed
WHERE path NOT IN (SELECT path FROM landed_files)
ORDER BY path, competition_id NULLS FIRST, season_id NULLS FIRST
