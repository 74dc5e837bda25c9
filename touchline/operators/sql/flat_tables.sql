-- The six flat tables over the raw document tables, written for DuckDB as common
-- table expressions. A file's current content is its latest landing whose every
-- element is a JSON object; repeated rows count once.
WITH
ev_all AS (
  SELECT file_name, landed_at, element, doc,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' END, false) AS ok
  FROM event_docs),
ev_cur AS (
  SELECT file_name, max(landed_at) AS cur
  FROM (SELECT file_name, landed_at FROM ev_all GROUP BY 1, 2 HAVING bool_and(ok))
  GROUP BY 1),
ev_doc AS (
  SELECT DISTINCT a.file_name, a.element, CASE WHEN a.ok THEN a.doc END AS doc
  FROM ev_all a JOIN ev_cur c ON a.file_name = c.file_name AND a.landed_at = c.cur),
ev_typed AS (
  SELECT file_name, element, doc,
         TRY_CAST(NULLIF(regexp_extract(file_name, '^events/([0-9]+)\.json$', 1), '') AS BIGINT) AS match_id,
         json_extract_string(doc, '$.type.name') AS type_raw,
         replace(lower(json_extract_string(doc, '$.type.name')), ' ', '_') AS payload_key
  FROM ev_doc
  WHERE json_exists(doc, '$.id')),
events_wide AS (
  SELECT doc, type_raw,
         NULLIF(json_extract_string(doc, '$.id'), '') AS event_id,
         match_id,
         TRY_CAST(json_extract(doc, '$.index') AS INTEGER) AS "index",
         TRY_CAST(json_extract(doc, '$.period') AS INTEGER) AS period,
         NULLIF(json_extract_string(doc, '$.timestamp'), '') AS "timestamp",
         TRY_CAST(json_extract(doc, '$.minute') AS INTEGER) AS minute,
         TRY_CAST(json_extract(doc, '$.second') AS INTEGER) AS second,
         NULLIF(type_raw, '') AS event_type,
         NULLIF(json_extract_string(doc, '$.team.name'), '') AS team,
         TRY_CAST(json_extract(doc, '$.player.id') AS BIGINT) AS player_id,
         NULLIF(json_extract_string(doc, '$.player.name'), '') AS player_name,
         TRY_CAST(json_extract_string(doc, '$.location[0]') AS DECIMAL(38, 18)) AS location_x,
         TRY_CAST(json_extract_string(doc, '$.location[1]') AS DECIMAL(38, 18)) AS location_y,
         CASE WHEN json_type(doc, '$."' || payload_key || '"') = 'OBJECT'
               AND json_type(doc, '$."' || payload_key || '".outcome') = 'OBJECT'
              THEN NULLIF(json_extract_string(doc, '$."' || payload_key || '".outcome.name'), '') END AS outcome
  FROM ev_typed),
events AS (
  SELECT event_id, match_id, "index", period, "timestamp", minute, second, event_type, team,
         player_id, player_name, location_x, location_y, outcome
  FROM events_wide),
shots AS (
  SELECT event_id, match_id, team, player_id, player_name, minute, location_x, location_y,
         TRY_CAST(json_extract_string(doc, '$.shot.statsbomb_xg') AS DECIMAL(38, 18)) AS xg,
         NULLIF(json_extract_string(doc, '$.shot.outcome.name'), '') AS shot_outcome,
         NULLIF(json_extract_string(doc, '$.shot.technique.name'), '') AS shot_technique,
         NULLIF(json_extract_string(doc, '$.shot.body_part.name'), '') AS shot_body_part
  FROM events_wide
  WHERE type_raw = 'Shot' AND json_type(doc, '$.shot') = 'OBJECT'),
passes AS (
  SELECT event_id, match_id, team, player_id, player_name, minute,
         TRY_CAST(json_extract_string(doc, '$.pass.length') AS DECIMAL(38, 18)) AS pass_length,
         TRY_CAST(json_extract_string(doc, '$.pass.angle') AS DECIMAL(38, 18)) AS pass_angle,
         NULLIF(json_extract_string(doc, '$.pass.recipient.name'), '') AS pass_recipient,
         NULLIF(json_extract_string(doc, '$.pass.outcome.name'), '') AS pass_outcome,
         coalesce(json_extract_string(doc, '$.pass.technique.name') = 'Through Ball', false) AS pass_through_ball,
         coalesce(json_type(doc, '$.pass.switch') = 'BOOLEAN'
                  AND json_extract_string(doc, '$.pass.switch') = 'true', false) AS pass_switch
  FROM events_wide
  WHERE type_raw = 'Pass' AND json_type(doc, '$.pass') = 'OBJECT'),
ma_all AS (
  SELECT file_name, landed_at, element, doc,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' END, false) AS ok
  FROM match_docs),
ma_cur AS (
  SELECT file_name, max(landed_at) AS cur
  FROM (SELECT file_name, landed_at FROM ma_all GROUP BY 1, 2 HAVING bool_and(ok))
  GROUP BY 1),
ma_doc AS (
  SELECT DISTINCT a.file_name, a.element, CASE WHEN a.ok THEN a.doc END AS doc
  FROM ma_all a JOIN ma_cur c ON a.file_name = c.file_name AND a.landed_at = c.cur),
matches AS (
  SELECT TRY_CAST(json_extract(doc, '$.match_id') AS BIGINT) AS match_id,
         TRY_CAST(json_extract_string(doc, '$.match_date') AS DATE) AS match_date,
         NULLIF(json_extract_string(doc, '$.home_team.home_team_name'), '') AS home_team,
         NULLIF(json_extract_string(doc, '$.away_team.away_team_name'), '') AS away_team,
         TRY_CAST(json_extract(doc, '$.home_score') AS INTEGER) AS home_score,
         TRY_CAST(json_extract(doc, '$.away_score') AS INTEGER) AS away_score,
         NULLIF(json_extract_string(doc, '$.competition.competition_name'), '') AS competition,
         NULLIF(json_extract_string(doc, '$.season.season_name'), '') AS season
  FROM ma_doc
  WHERE json_exists(doc, '$.match_id') AND json_exists(doc, '$.match_date')
    AND json_exists(doc, '$.home_score') AND json_exists(doc, '$.away_score')
    AND json_exists(doc, '$.home_team.home_team_name') AND json_exists(doc, '$.away_team.away_team_name')
    AND json_exists(doc, '$.competition.competition_name') AND json_exists(doc, '$.season.season_name')),
li_all AS (
  SELECT file_name, landed_at, element, doc,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' END, false) AS ok
  FROM lineup_docs),
li_cur AS (
  SELECT file_name, max(landed_at) AS cur
  FROM (SELECT file_name, landed_at FROM li_all GROUP BY 1, 2 HAVING bool_and(ok))
  GROUP BY 1),
li_doc AS (
  SELECT DISTINCT a.file_name, a.element, CASE WHEN a.ok THEN a.doc END AS doc
  FROM li_all a JOIN li_cur c ON a.file_name = c.file_name AND a.landed_at = c.cur),
li_entries AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '^lineups/([0-9]+)\.json$', 1), '') AS BIGINT) AS match_id,
         NULLIF(json_extract_string(doc, '$.team_name'), '') AS team,
         unnest(CASE WHEN json_type(doc, '$.lineup') = 'ARRAY' THEN json_extract(doc, '$.lineup[*]') ELSE [] END) AS e
  FROM li_doc
  WHERE json_exists(doc, '$.team_name')),
lineups AS (
  SELECT match_id, team,
         TRY_CAST(json_extract(e, '$.player_id') AS BIGINT) AS player_id,
         NULLIF(json_extract_string(e, '$.player_name'), '') AS player_name,
         TRY_CAST(json_extract(e, '$.jersey_number') AS INTEGER) AS jersey_number,
         NULLIF(json_extract_string(e, '$.positions[0].position'), '') AS position
  FROM li_entries
  WHERE json_exists(e, '$.player_id') AND json_exists(e, '$.player_name')),
players AS (
  SELECT DISTINCT ON (player_id) player_id, player_name, team
  FROM events
  WHERE player_id IS NOT NULL
  ORDER BY player_id, match_id NULLS FIRST, "index" NULLS LAST, event_id NULLS FIRST),
player_shooting_stats AS (
  SELECT player_id, player_name, team,
         count(DISTINCT match_id) AS matches_played,
         count(*) AS total_shots,
         count(*) FILTER (WHERE shot_outcome IN ('Saved', 'Goal')) AS shots_on_target,
         count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals,
         round(sum(xg), 2) AS total_xg,
         (2 * CAST(sum(xg) * 1000000000 AS HUGEINT) * 1000 + count(*) * 1000000000)
           // (2 * count(*) * 1000000000) / 1000.0 AS xg_per_shot,
         count(*) FILTER (WHERE shot_outcome = 'Goal') - round(sum(xg), 2) AS goals_minus_xg,
         (2 * count(*) * 100 + count(DISTINCT match_id)) // NULLIF(2 * count(DISTINCT match_id), 0) / 100.0 AS shots_per_match
  FROM shots
  GROUP BY player_id, player_name, team),
player_passing_stats AS (
  SELECT player_id, player_name, team,
         count(*) AS total_passes,
         count(*) FILTER (WHERE pass_outcome IS NULL) AS completed_passes,
         (2 * 100 * count(*) FILTER (WHERE pass_outcome IS NULL) * 10 + count(*)) // (2 * count(*)) / 10.0 AS completion_rate_pct,
         (2 * CAST(sum(pass_length) * 1000000000 AS HUGEINT) * 10 + count(pass_length) * 1000000000)
           // NULLIF(2 * count(pass_length) * 1000000000, 0) / 10.0 AS avg_pass_length,
         count(*) FILTER (WHERE pass_through_ball) AS through_balls,
         count(*) FILTER (WHERE pass_switch) AS switches,
         count(*) FILTER (WHERE pass_length > 25) AS progressive_passes
  FROM passes
  GROUP BY player_id, player_name, team),
pressure_success AS (
  SELECT p.event_id, p.match_id, p.team, p."index" AS press_index,
         CASE WHEN p.match_id IS NOT NULL AND p.team IS NOT NULL AND p."index" IS NOT NULL AND EXISTS (
           SELECT 1 FROM events r
           WHERE r.event_type = 'Ball Recovery' AND r.match_id = p.match_id AND r.team = p.team
             AND r."index" > p."index" AND r."index" <= p."index" + 5) THEN 1 ELSE 0 END AS success
  FROM events p
  WHERE p.event_type = 'Pressure'),
team_match_pressing AS (
  SELECT match_id, team, count(*) AS pressures, sum(success) AS successful_pressures
  FROM pressure_success
  GROUP BY match_id, team),
team_pressing_stats AS (
  SELECT team, count(*) AS matches, sum(pressures) AS total_pressures,
         (2 * sum(pressures) * 10 + count(*)) // (2 * count(*)) / 10.0 AS avg_pressures_per_match,
         (2 * 100 * sum(successful_pressures) * 10 + sum(pressures)) // NULLIF(2 * sum(pressures), 0) / 10.0 AS press_success_rate_pct
  FROM team_match_pressing
  GROUP BY team),
team_match_xg AS (
  SELECT match_id, team, round(sum(xg), 2) AS xg
  FROM shots
  GROUP BY match_id, team),
match_xg_summary AS (
  SELECT m.match_id, m.match_date, m.home_team, m.away_team,
         coalesce(h.xg, 0) AS home_xg, coalesce(a.xg, 0) AS away_xg,
         m.home_score AS home_goals, m.away_score AS away_goals,
         (m.home_score + m.away_score) - (coalesce(h.xg, 0) + coalesce(a.xg, 0)) AS total_xg_diff,
         m.competition, m.season
  FROM matches m
  LEFT JOIN team_match_xg h ON h.match_id = m.match_id AND h.team = m.home_team
  LEFT JOIN team_match_xg a ON a.match_id = m.match_id AND a.team = m.away_team),
top_chance_creators AS (
  SELECT player_id, player_name, team,
         count(*) FILTER (WHERE pass_through_ball) AS key_passes,
         count(*) AS total_passes,
         (2 * 100 * count(*) FILTER (WHERE pass_through_ball) * 100 + count(*)) // (2 * count(*)) / 100.0 AS key_pass_rate_pct
  FROM passes
  GROUP BY player_id, player_name, team
  HAVING count(*) FILTER (WHERE pass_through_ball) > 0),
final_all AS (
  SELECT file_name, landed_at, element, doc,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' END, false) AS ok
  FROM final_lineup_docs),
final_cur AS (
  SELECT file_name, max(landed_at) AS cur
  FROM (SELECT file_name, landed_at FROM final_all GROUP BY 1, 2 HAVING bool_and(ok))
  GROUP BY 1),
spells AS (
  SELECT match_id, team, json_extract_string(e, '$.player_id')::BIGINT AS player_id,
         NULLIF(json_extract_string(e, '$.player_name'), '') AS player_name, unnest(json_extract(e, '$.positions[*]')) AS s
  FROM (SELECT TRY_CAST(regexp_extract(file_name, '^final_lineups/([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
               NULLIF(json_extract_string(doc, '$.team_name'), '') AS team, unnest(json_extract(doc, '$.lineup[*]')) AS e
        FROM (SELECT DISTINCT a.file_name, a.element, CASE WHEN a.ok THEN a.doc END AS doc
              FROM final_all a JOIN final_cur c ON a.file_name = c.file_name AND a.landed_at = c.cur))),
lengths AS (
  SELECT match_id, coalesce(max(t) FILTER (period = 1), 0) AS p1, coalesce(max(t) FILTER (period = 2), 0) AS p2,
         coalesce(max(t) FILTER (period = 3), 0) AS p3, coalesce(max(t) FILTER (period = 4), 0) AS p4
  FROM (SELECT match_id, period, split_part("timestamp", ':', 1)::INT * 3600 + split_part("timestamp", ':', 2)::INT * 60
                                 + split_part("timestamp", ':', 3)::DECIMAL(18, 3) AS t
        FROM events)
  GROUP BY 1),
clocks AS (
  SELECT match_id, player_id, player_name, team, p1, p2, p3, p4,
         json_extract_string(s, '$.from') = '00:00' AND json_extract(s, '$.from_period')::INT = 1 AS at_kick_off,
         json_extract_string(s, '$.from') AS f, json_extract(s, '$.from_period')::INT AS fp,
         json_extract_string(s, '$.to') AS t, TRY_CAST(json_extract_string(s, '$.to_period') AS INT) AS tp
  FROM spells JOIN lengths USING (match_id)),
offsets AS (
  SELECT *, split_part(f, ':', 1)::INT * 60 + split_part(f, ':', 2)::INT AS fs, split_part(t, ':', 1)::INT * 60 + split_part(t, ':', 2)::INT AS ts
  FROM clocks),
timed AS (
  SELECT match_id, player_id, player_name, team, at_kick_off,
         CASE fp WHEN 1 THEN least(fs, p1) WHEN 2 THEN p1 + least(fs - 2700, p2) WHEN 3 THEN p1 + p2 + least(fs - 5400, p3)
                 WHEN 4 THEN p1 + p2 + p3 + least(fs - 6300, p4) ELSE p1 + p2 + p3 + p4 END AS a,
         CASE tp WHEN 1 THEN least(ts, p1) WHEN 2 THEN p1 + least(ts - 2700, p2) WHEN 3 THEN p1 + p2 + least(ts - 5400, p3)
                 WHEN 4 THEN p1 + p2 + p3 + least(ts - 6300, p4) ELSE p1 + p2 + p3 + p4 END AS b
  FROM offsets),
player_minutes AS (
  SELECT match_id, player_id, min(player_name) AS player_name, min(team) AS team, bool_or(coalesce(at_kick_off, false)) AS started,
         round(sum(greatest(0, b - greatest(a, coalesce(earlier, 0))))::DECIMAL(18, 3) / 60, 2) AS minutes
  FROM (SELECT *, max(b) OVER (PARTITION BY match_id, player_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM timed)
  WHERE player_id IS NOT NULL
  GROUP BY 1, 2)
