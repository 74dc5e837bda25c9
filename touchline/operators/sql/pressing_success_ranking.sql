SELECT team, total_pressures, press_success_rate_pct,
       CAST(rank() OVER (ORDER BY press_success_rate_pct DESC NULLS LAST) AS INTEGER) AS rank FROM team_pressing_stats
