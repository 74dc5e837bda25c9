SELECT event_type, count(*) AS n_events, count(DISTINCT match_id) AS n_matches,
       (2 * 100 * count(*) * 100 + (SELECT count(*) FROM events)) // (2 * (SELECT count(*) FROM events)) / 100.0 AS share_pct
FROM events GROUP BY event_type
