-- include crawl_views
SELECT CAST(seed_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS line FROM friends
