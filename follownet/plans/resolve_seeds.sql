-- include crawl_views
SELECT request, seed_id, state FROM resolved
