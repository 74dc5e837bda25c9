, docs AS (
  SELECT 'event_docs' AS table_name, file_name, landed_at, element, ok FROM ev_all
  UNION ALL
  SELECT 'lineup_docs', file_name, landed_at, element,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' END, false)
  FROM lineup_docs),
landings AS (
  SELECT table_name, file_name, landed_at, count(*) AS n, count(DISTINCT element) AS n_elements, bool_and(ok) AS ok
  FROM docs GROUP BY 1, 2, 3),
judged AS (
  SELECT *, coalesce(landed_at < max(CASE WHEN ok THEN landed_at END) OVER (PARTITION BY table_name, file_name), false) AS superseded
  FROM landings)
SELECT t.table_name, count(DISTINCT file_name) AS files, count(*) FILTER (superseded) AS landings_removed,
       coalesce(sum(n), 0) AS rows_before, coalesce(sum(n_elements) FILTER (NOT superseded), 0) AS rows_after
FROM (VALUES ('event_docs'), ('lineup_docs')) t(table_name) LEFT JOIN judged USING (table_name)
GROUP BY 1
