-- include crawl_views
SELECT seed_id, user_id AS friend_id FROM friends
