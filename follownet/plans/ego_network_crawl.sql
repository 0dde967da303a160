-- include crawl_views
, cur AS (
  SELECT status_id, author.id AS user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
    FROM posts) t
  WHERE rn = 1
), counts AS (
  SELECT user_id, count(*) AS n FROM (
    SELECT c.user_id, row_number() OVER (PARTITION BY c.user_id ORDER BY c.status_id DESC) AS rk
    FROM cur c JOIN prof p ON p.user_id = c.user_id AND NOT p.is_protected) t
  WHERE rk <= 600 GROUP BY user_id
)
SELECT u.seed_id, u.user_id, u.user_id = u.seed_id AS is_seed,
       EXISTS (SELECT 1 FROM hop1 h WHERE h.seed_id = u.seed_id AND h.user_id = u.user_id) AS in_hop1,
       EXISTS (SELECT 1 FROM friends f WHERE f.seed_id = u.seed_id AND f.user_id = u.user_id) AS is_friend,
       EXISTS (SELECT 1 FROM hop2 h WHERE h.seed_id = u.seed_id AND h.dst_id = u.user_id) AS in_hop2,
       CAST(coalesce(c.n, 0) AS INTEGER) AS n_posts
FROM universe u LEFT JOIN counts c ON c.user_id = u.user_id
