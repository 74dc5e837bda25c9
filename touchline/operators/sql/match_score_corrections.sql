, ma_land AS (
  SELECT file_name, landed_at, bool_and(ok) AS ok FROM ma_all GROUP BY 1, 2),
ma_valid_doc AS (
  SELECT a.file_name, a.landed_at, CASE WHEN l.ok THEN a.doc END AS doc
  FROM ma_all a JOIN ma_land l ON a.file_name = l.file_name AND a.landed_at = l.landed_at
  WHERE l.ok),
listed AS (
  SELECT DISTINCT file_name, landed_at,
         TRY_CAST(json_extract(doc, '$.match_id') AS BIGINT) AS match_id,
         TRY_CAST(json_extract(doc, '$.home_score') AS INTEGER) AS hs,
         TRY_CAST(json_extract(doc, '$.away_score') AS INTEGER) AS aws
  FROM ma_valid_doc
  WHERE TRY_CAST(json_extract(doc, '$.match_id') AS BIGINT) IS NOT NULL),
cur AS (
  SELECT l.* FROM listed l JOIN ma_cur c ON c.file_name = l.file_name AND c.cur = l.landed_at),
earlier AS (
  SELECT l.* FROM listed l JOIN ma_cur c ON c.file_name = l.file_name
  WHERE l.landed_at < c.cur AND l.hs IS NOT NULL AND l.aws IS NOT NULL)
SELECT e.match_id, e.landed_at, e.hs AS old_home_score, e.aws AS old_away_score,
       c.hs AS home_score, c.aws AS away_score
FROM earlier e LEFT JOIN cur c ON c.file_name = e.file_name AND c.match_id = e.match_id
WHERE NOT coalesce(e.hs = c.hs AND e.aws = c.aws, false)
