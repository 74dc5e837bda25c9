SELECT count(*) AS total_matches,
       coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0) AS total_goals,
       (2 * CAST((sum(home_xg) + sum(away_xg)) * 100 AS HUGEINT) * 100 + count(*) * 100) // NULLIF(2 * count(*) * 100, 0) / 100.0 AS avg_xg
FROM match_xg_summary
