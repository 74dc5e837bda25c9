, missing_match AS (
  SELECT file_name, element, unnest([
    CASE WHEN NOT json_exists(doc, '$.match_id') THEN 'match_id' END,
    CASE WHEN NOT json_exists(doc, '$.match_date') THEN 'match_date' END,
    CASE WHEN NOT json_exists(doc, '$.home_score') THEN 'home_score' END,
    CASE WHEN NOT json_exists(doc, '$.away_score') THEN 'away_score' END,
    CASE WHEN NOT json_exists(doc, '$.home_team.home_team_name') THEN 'home_team.home_team_name' END,
    CASE WHEN NOT json_exists(doc, '$.away_team.away_team_name') THEN 'away_team.away_team_name' END,
    CASE WHEN NOT json_exists(doc, '$.competition.competition_name') THEN 'competition.competition_name' END,
    CASE WHEN NOT json_exists(doc, '$.season.season_name') THEN 'season.season_name' END]) AS field
  FROM ma_doc),
lineup_entries AS (
  SELECT file_name, element, unnest(json_extract(doc, '$.lineup[*]')) AS e
  FROM li_doc WHERE json_type(doc, '$.lineup') = 'ARRAY'),
missing_entry AS (
  SELECT file_name, element, unnest([
    CASE WHEN NOT json_exists(e, '$.player_id') THEN 'lineup.player_id' END,
    CASE WHEN NOT json_exists(e, '$.player_name') THEN 'lineup.player_name' END]) AS field
  FROM lineup_entries)
SELECT file_name, element, 'matches' AS kind, field FROM missing_match WHERE field IS NOT NULL
UNION ALL
SELECT file_name, element, 'events', 'id' FROM ev_doc WHERE NOT json_exists(doc, '$.id')
UNION ALL
SELECT file_name, element, 'lineups', 'team_name' FROM li_doc WHERE NOT json_exists(doc, '$.team_name')
UNION ALL
SELECT DISTINCT file_name, element, 'lineups', field FROM missing_entry WHERE field IS NOT NULL
