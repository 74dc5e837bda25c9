SELECT team, 100.0 * sum(completed_passes) / NULLIF(sum(total_passes), 0) AS pass_completion_pct FROM player_passing_stats GROUP BY team
