-- include crawl_views
SELECT seed_id, src_id, dst_id, CAST(min(hop) AS INTEGER) AS hop FROM (
  SELECT seed_id, seed_id AS src_id, user_id AS dst_id, 1 AS hop FROM hop1
  UNION ALL SELECT seed_id, src_id, dst_id, 2 AS hop FROM hop2) t
GROUP BY seed_id, src_id, dst_id
