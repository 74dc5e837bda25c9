SELECT m.competition, m.season, p.player_id, p.player_name, p.team,
         count(*) AS total_passes,
         count(*) FILTER (WHERE pass_outcome IS NULL) AS completed_passes,
         (2 * 100 * count(*) FILTER (WHERE pass_outcome IS NULL) * 10 + count(*)) // (2 * count(*)) / 10.0 AS completion_rate_pct,
         (2 * CAST(sum(pass_length) * 1000000000 AS HUGEINT) * 10 + count(pass_length) * 1000000000)
           // NULLIF(2 * count(pass_length) * 1000000000, 0) / 10.0 AS avg_pass_length,
         count(*) FILTER (WHERE pass_through_ball) AS through_balls,
         count(*) FILTER (WHERE pass_switch) AS switches,
         count(*) FILTER (WHERE pass_length > 25) AS progressive_passes
FROM passes p JOIN matches m ON m.match_id = p.match_id
GROUP BY m.competition, m.season, p.player_id, p.player_name, p.team
