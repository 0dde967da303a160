-- include crawl_views
, cur AS (
  SELECT status_id, author.id AS user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
    FROM posts) t
  WHERE rn = 1
), ranked AS (
  SELECT user_id, status_id FROM (
    SELECT c.user_id, c.status_id,
           row_number() OVER (PARTITION BY c.user_id ORDER BY c.status_id DESC) AS rk
    FROM cur c JOIN prof p ON p.user_id = c.user_id AND NOT p.is_protected) t
  WHERE rk <= 600
)
SELECT u.seed_id, u.user_id, r.status_id FROM universe u JOIN ranked r ON r.user_id = u.user_id
