SELECT match_id, player_id, player_name, team, count(*) AS shots,
       count(*) FILTER (WHERE shot_outcome IN ('Saved', 'Goal')) AS shots_on_target,
       count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals, round(sum(xg), 2) AS xg
FROM shots GROUP BY match_id, player_id, player_name, team
