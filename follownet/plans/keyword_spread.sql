-- include search_views
, firsts AS (
  SELECT keyword, user_id, min(status_id) AS first_id FROM matches GROUP BY 1, 2
), taken AS (
  SELECT f.keyword, f.user_id, count(*) AS sources, arg_max(s.user_id, s.first_id) AS source_id
  FROM firsts f JOIN (SELECT DISTINCT src_id, dst_id FROM follow_edges) e ON e.src_id = f.user_id
  JOIN firsts s ON s.keyword = f.keyword AND s.user_id = e.dst_id AND s.first_id < f.first_id
  GROUP BY 1, 2
), steps AS (
  SELECT f.*, coalesce(t.sources, 0) AS sources, t.source_id
  FROM firsts f LEFT JOIN taken t ON t.keyword = f.keyword AND t.user_id = f.user_id
)
SELECT * FROM (
  WITH RECURSIVE placed AS (
    SELECT *, user_id AS origin_id, 0 AS depth FROM steps WHERE source_id IS NULL
    UNION ALL
    SELECT s.*, p.origin_id, p.depth + 1 FROM placed p JOIN steps s ON s.keyword = p.keyword AND s.source_id = p.user_id
  )
  SELECT * FROM placed
) chains
