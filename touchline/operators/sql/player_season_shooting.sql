SELECT m.competition, m.season, s.player_id, s.player_name, s.team,
         count(DISTINCT s.match_id) AS matches_played,
         count(*) AS total_shots,
         count(*) FILTER (WHERE shot_outcome IN ('Saved', 'Goal')) AS shots_on_target,
         count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals,
         round(sum(xg), 2) AS total_xg,
         (2 * CAST(sum(xg) * 1000000000 AS HUGEINT) * 1000 + count(*) * 1000000000)
           // (2 * count(*) * 1000000000) / 1000.0 AS xg_per_shot,
         count(*) FILTER (WHERE shot_outcome = 'Goal') - round(sum(xg), 2) AS goals_minus_xg,
         (2 * count(*) * 100 + count(DISTINCT s.match_id)) // NULLIF(2 * count(DISTINCT s.match_id), 0) / 100.0 AS shots_per_match
FROM shots s JOIN matches m ON m.match_id = s.match_id
GROUP BY m.competition, m.season, s.player_id, s.player_name, s.team
