, counted AS (
  SELECT match_id, period, TRY_CAST(json_extract(doc, '$.possession') AS BIGINT) AS possession, team, "index", event_id, location_x, event_type,
         split_part("timestamp", ':', 1)::INT * 3600 + split_part("timestamp", ':', 2)::INT * 60 + split_part("timestamp", ':', 3)::DECIMAL(18, 3) AS t
  FROM events_wide
  WHERE "index" IS NOT NULL AND location_x IS NOT NULL AND team = json_extract_string(doc, '$.possession_team.name')),
ordered AS (
  SELECT *, row_number() OVER w AS first, row_number() OVER (PARTITION BY match_id, period, possession, team ORDER BY "index" DESC, event_id DESC) AS last
  FROM counted WHERE possession IS NOT NULL
  WINDOW w AS (PARTITION BY match_id, period, possession, team ORDER BY "index", event_id))
SELECT match_id, period, possession, team,
       max(CASE WHEN first = 1 THEN CASE WHEN location_x < 40 THEN 'defensive' WHEN location_x < 80 THEN 'middle' ELSE 'attacking' END END) AS start_zone,
       count(*) AS n_events, max(t) - min(t) AS duration_seconds,
       coalesce(bool_or(last = 1 AND event_type = 'Shot'), false) AS ended_in_shot
FROM ordered GROUP BY 1, 2, 3, 4
