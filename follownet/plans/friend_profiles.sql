-- include crawl_views
SELECT seed_id, user_id AS friend_id, screen_name, followers_count, is_protected,
       NOT is_protected AS expand
FROM friends
