, ma_land AS (
  SELECT file_name, landed_at, bool_and(ok) AS ok FROM ma_all GROUP BY 1, 2),
ma_valid AS (
  SELECT DISTINCT a.file_name, a.landed_at, a.element, a.doc
  FROM ma_all a JOIN ma_land l ON a.file_name = l.file_name AND a.landed_at = l.landed_at
  WHERE l.ok),
ma_complete AS (
  SELECT file_name, landed_at, element,
         TRY_CAST(json_extract(doc, '$.match_id') AS BIGINT) AS match_id,
         TRY_CAST(json_extract_string(doc, '$.match_date') AS DATE) AS match_date,
         NULLIF(json_extract_string(doc, '$.home_team.home_team_name'), '') AS home_team,
         NULLIF(json_extract_string(doc, '$.away_team.away_team_name'), '') AS away_team,
         TRY_CAST(json_extract(doc, '$.home_score') AS INTEGER) AS home_score,
         TRY_CAST(json_extract(doc, '$.away_score') AS INTEGER) AS away_score,
         NULLIF(json_extract_string(doc, '$.competition.competition_name'), '') AS competition,
         NULLIF(json_extract_string(doc, '$.season.season_name'), '') AS season
  FROM ma_valid
  WHERE json_exists(doc, '$.match_id') AND json_exists(doc, '$.match_date')
    AND json_exists(doc, '$.home_score') AND json_exists(doc, '$.away_score')
    AND json_exists(doc, '$.home_team.home_team_name') AND json_exists(doc, '$.away_team.away_team_name')
    AND json_exists(doc, '$.competition.competition_name') AND json_exists(doc, '$.season.season_name'))
SELECT DISTINCT ON (match_id) match_id, match_date, home_team, away_team, home_score, away_score, competition, season
FROM ma_complete
WHERE match_id IS NOT NULL
ORDER BY match_id, landed_at DESC, file_name DESC, element DESC
