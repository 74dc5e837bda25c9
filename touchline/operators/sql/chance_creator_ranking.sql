SELECT *, CAST(rank() OVER (ORDER BY key_passes DESC) AS INTEGER) AS rank FROM top_chance_creators
