-- include search_views
SELECT replace(r.keyword, ' ', '_') AS slug,
       '"' || r.keyword || '","' || CAST(r.status_id AS VARCHAR) || '","'
       || coalesce(r.screen_name, 'null') || '","' || coalesce(r.text, 'null') || '","'
       || CAST(r.retweet_count AS VARCHAR) || '","' || coalesce(r.source, 'null') || '","'
       || CAST(r.mention_count AS VARCHAR) || '"' AS line
FROM records r JOIN ranked k ON k.keyword = r.keyword AND k.status_id = r.status_id
WHERE k.rk <= 500
