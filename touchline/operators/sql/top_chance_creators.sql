SELECT * FROM top_chance_creators
