WITH cur AS (
  SELECT status_id, author.id AS user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
    FROM posts) t
  WHERE rn = 1
), known AS (
  SELECT user_id FROM accounts UNION SELECT src_id FROM follow_edges
  UNION SELECT dst_id FROM follow_edges UNION SELECT user_id FROM cur
), facts AS (
  SELECT k.user_id, a.fetched_at, coalesce(f.followers, 0) AS followers, p.newest_post_id
  FROM known k
  LEFT JOIN (SELECT user_id, max(fetched_at) AS fetched_at FROM accounts GROUP BY 1) a ON a.user_id = k.user_id
  LEFT JOIN (SELECT dst_id, count(DISTINCT src_id) AS followers FROM follow_edges WHERE src_id <> dst_id GROUP BY 1) f
    ON f.dst_id = k.user_id
  LEFT JOIN (SELECT user_id, max(status_id) AS newest_post_id FROM cur GROUP BY 1) p ON p.user_id = k.user_id
  WHERE k.user_id IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (ORDER BY fetched_at NULLS FIRST, followers DESC, user_id) - 1 AS place FROM facts
)
SELECT user_id, place // 100 + 1 AS request_no, place // 6000 + 1 AS window_no, fetched_at, newest_post_id FROM placed
