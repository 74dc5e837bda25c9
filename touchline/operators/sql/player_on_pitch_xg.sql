, timed_shots AS (
  SELECT match_id, event_id, team AS shooting, coalesce(xg, 0) AS xg, period,
         CASE period WHEN 1 THEN 0 WHEN 2 THEN 2700 WHEN 3 THEN 5400 ELSE 6300 END + split_part("timestamp", ':', 1)::INT * 3600
           + split_part("timestamp", ':', 2)::INT * 60 + split_part("timestamp", ':', 3)::DECIMAL(18, 3) AS clock,
         row_number() OVER () AS shot
  FROM (SELECT match_id, event_id, team, period, "timestamp", TRY_CAST(json_extract_string(doc, '$.shot.statsbomb_xg') AS DECIMAL(38, 18)) AS xg
        FROM events_wide WHERE type_raw = 'Shot' AND json_type(doc, '$.shot') = 'OBJECT')
  WHERE period BETWEEN 1 AND 4 AND team IS NOT NULL AND "timestamp" IS NOT NULL),
on_pitch AS (
  SELECT DISTINCT o.match_id, o.player_id, s.shot, s.shooting, s.xg
  FROM offsets o JOIN timed_shots s ON o.match_id = s.match_id
   AND (o.fp < s.period OR o.fp = s.period AND o.fs <= s.clock)
   AND (o.t IS NULL OR o.tp IS NULL OR o.tp > s.period OR o.tp = s.period AND o.ts > s.clock))
SELECT player_id, team, sum(minutes) AS minutes,
       coalesce(sum(shots_for), 0)::BIGINT AS shots_for, coalesce(sum(xg_for), 0) AS xg_for,
       coalesce(sum(shots_against), 0)::BIGINT AS shots_against, coalesce(sum(xg_against), 0) AS xg_against
FROM player_minutes
LEFT JOIN (
  SELECT match_id, player_id,
         count(*) FILTER (shooting IS NOT DISTINCT FROM team) AS shots_for, sum(xg) FILTER (shooting IS NOT DISTINCT FROM team) AS xg_for,
         count(*) FILTER (shooting IS DISTINCT FROM team) AS shots_against, sum(xg) FILTER (shooting IS DISTINCT FROM team) AS xg_against
  FROM on_pitch JOIN player_minutes USING (match_id, player_id)
  GROUP BY 1, 2) USING (match_id, player_id)
GROUP BY 1, 2
