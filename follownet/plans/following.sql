-- include crawl_views
SELECT s.seed_id, p.user_id, p.screen_name, p.followers_count, p.is_protected,
       p.status.text AS latest_status_text, e.list_pos AS position
FROM seeds s JOIN edges e ON e.src_id = s.seed_id JOIN prof p ON p.user_id = e.dst_id
