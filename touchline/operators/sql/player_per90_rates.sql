, totals AS (
  SELECT match_id, player_id, count(*) FILTER (type_raw = 'Pressure') AS pressures
  FROM events_wide GROUP BY 1, 2),
shot_totals AS (SELECT match_id, player_id, count(*) AS shots, sum(xg) AS xg FROM shots GROUP BY 1, 2),
pass_totals AS (SELECT match_id, player_id, count(*) AS passes FROM passes GROUP BY 1, 2)
SELECT competition, season, player_id, min(player_name) AS player_name, sum(minutes) AS minutes,
       round(90 * coalesce(sum(shots), 0) / sum(minutes), 2) AS shots_per90,
       round(90 * coalesce(sum(xg), 0) / sum(minutes), 2) AS xg_per90,
       round(90 * coalesce(sum(passes), 0) / sum(minutes), 2) AS passes_per90,
       round(90 * coalesce(sum(pressures), 0) / sum(minutes), 2) AS pressures_per90
FROM player_minutes
JOIN matches USING (match_id)
LEFT JOIN totals USING (match_id, player_id)
LEFT JOIN shot_totals USING (match_id, player_id)
LEFT JOIN pass_totals USING (match_id, player_id)
WHERE minutes > 0
GROUP BY 1, 2, 3
