SELECT m.competition, m.season, t.team, count(*) AS matches, sum(pressures) AS total_pressures,
         (2 * sum(pressures) * 10 + count(*)) // (2 * count(*)) / 10.0 AS avg_pressures_per_match,
         (2 * 100 * sum(successful_pressures) * 10 + sum(pressures)) // NULLIF(2 * sum(pressures), 0) / 10.0 AS press_success_rate_pct
FROM team_match_pressing t JOIN matches m ON m.match_id = t.match_id
GROUP BY m.competition, m.season, t.team
