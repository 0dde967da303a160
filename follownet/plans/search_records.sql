-- include search_views
SELECT keyword, status_id, screen_name, text, retweet_count, source, mention_count FROM records
