-- include crawl_views
, keys AS (
  SELECT seed_id, seed_id AS key_id FROM seeds
  UNION SELECT seed_id, friend_id FROM expanded
), sets AS (
  SELECT seed_id, seed_id AS key_id, user_id AS dst_id FROM hop1
  UNION SELECT seed_id, src_id, dst_id FROM hop2
)
SELECT k.seed_id, k.key_id,
       coalesce(list_sort(list(s.dst_id) FILTER (WHERE s.dst_id IS NOT NULL)), []::BIGINT[]) AS follows
FROM keys k LEFT JOIN sets s ON s.seed_id = k.seed_id AND s.key_id = k.key_id
GROUP BY k.seed_id, k.key_id
