-- include search_views
SELECT keyword, status_id, user_id FROM matches
