-- include crawl_views
, ties AS (
  SELECT a.seed_id, a.user_id AS a, b.user_id AS b
  FROM friends a JOIN friends b ON b.seed_id = a.seed_id
  JOIN edges e ON e.src_id = a.user_id AND e.dst_id = b.user_id
  JOIN edges r ON r.src_id = b.user_id AND r.dst_id = a.user_id
), reach AS (
  SELECT seed_id, user_id AS a, user_id AS b FROM friends
  UNION SELECT r.seed_id, r.a, t.b FROM reach r JOIN ties t ON t.seed_id = r.seed_id AND t.a = r.b
), circles AS (
  SELECT seed_id, a AS friend_id, min(b) AS circle_id, count(*) AS circle_size FROM reach GROUP BY 1, 2
)
SELECT c.seed_id, c.friend_id,
       (SELECT count(*) FROM ties t WHERE t.seed_id = c.seed_id AND t.a = c.friend_id) AS ties,
       c.circle_id, c.circle_size
FROM circles c
