SELECT m.competition, m.season, count(*) AS n_events, count(DISTINCT e.player_id) AS n_players
FROM events e JOIN matches m ON m.match_id = e.match_id GROUP BY m.competition, m.season
