-- include search_views
SELECT r.keyword, r.status_id, r.screen_name, r.text, r.retweet_count, r.source, r.mention_count
FROM records r JOIN ranked k ON k.keyword = r.keyword AND k.status_id = r.status_id
WHERE k.rk <= 500
