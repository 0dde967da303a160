-- include crawl_views
, theirs AS (
  SELECT e.src_id AS friend_id, e.dst_id AS user_id
  FROM edges e JOIN edges r ON r.src_id = e.dst_id AND r.dst_id = e.src_id
  JOIN prof p ON p.user_id = e.dst_id AND p.followers_count <= 1000
), shared AS (
  SELECT x.seed_id, t.user_id, count(*) AS common_friends
  FROM expanded x JOIN theirs t ON t.friend_id = x.friend_id AND t.user_id <> x.seed_id
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src_id = x.seed_id AND e.dst_id = t.user_id)
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY common_friends DESC, user_id) AS INTEGER) AS rank
  FROM shared) t
WHERE rank <= 10
