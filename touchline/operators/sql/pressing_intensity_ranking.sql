SELECT *, CAST(rank() OVER (ORDER BY avg_pressures_per_match DESC NULLS FIRST) AS INTEGER) AS rank FROM team_pressing_stats
