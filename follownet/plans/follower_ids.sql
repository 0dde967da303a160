-- include crawl_views
SELECT DISTINCT s.seed_id, f.src_id AS follower_id
FROM seeds s JOIN follow_edges f ON f.dst_id = s.seed_id
WHERE f.src_id <> s.seed_id
