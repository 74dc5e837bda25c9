SELECT player_id, count(DISTINCT (player_name, team)) AS n_variants,
       list_sort(list_distinct(list(player_name) FILTER (WHERE player_name IS NOT NULL))) AS names,
       count(*) AS n_events, count(DISTINCT match_id) AS n_matches
FROM events WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(DISTINCT (player_name, team)) > 1
