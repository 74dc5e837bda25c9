SELECT CAST(c.competition_id AS BIGINT) AS competition_id, CAST(c.season_id AS BIGINT) AS season_id, f.path,
       f.modified_at, c.match_updated
FROM competitions c
JOIN landed_files f
  ON f.path = 'matches/' || CAST(c.competition_id AS BIGINT) || '/' || CAST(c.season_id AS BIGINT) || '.json'
WHERE c.match_updated > f.modified_at
