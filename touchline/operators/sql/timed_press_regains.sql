, on_the_ball AS (
  SELECT event_id, match_id, period, event_type, team, NULLIF(json_extract_string(doc, '$.possession_team.name'), '') AS holder,
         CAST(split_part("timestamp", ':', 1) AS INTEGER) * 3600.0 + CAST(split_part("timestamp", ':', 2) AS INTEGER) * 60
           + CAST(split_part("timestamp", ':', 3) AS DECIMAL(6, 3)) AS at
  FROM events_wide WHERE "timestamp" IS NOT NULL),
regained AS (
  SELECT team, count(*) AS regains FROM on_the_ball p
  WHERE event_type = 'Pressure' AND holder <> team AND EXISTS (
    SELECT 1 FROM on_the_ball e
    WHERE e.match_id = p.match_id AND e.period = p.period AND e.holder = p.team AND e.at > p.at AND e.at <= p.at + 5)
  GROUP BY team),
approximate AS (SELECT team, count(*) AS pressures, sum(success) AS successes FROM pressure_success GROUP BY team)
SELECT a.team, pressures, coalesce(regains, 0) AS regains, successes AS approximate_regains,
       (2 * 100 * coalesce(regains, 0) * 10 + pressures) // (2 * pressures) / 10.0 AS regain_pct
FROM approximate a LEFT JOIN regained r ON r.team = a.team
