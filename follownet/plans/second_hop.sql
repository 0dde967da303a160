-- include crawl_views
SELECT seed_id, src_id, dst_id FROM hop2
