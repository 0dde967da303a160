-- include crawl_views
SELECT seed_id, user_id FROM universe
