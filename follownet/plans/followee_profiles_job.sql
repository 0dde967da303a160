-- include lookup_views
SELECT DISTINCT r.user_id AS requester_id, p.user_id,
       'User{id=' || CAST(p.user_id AS VARCHAR) || ', screenName=' || p.screen_name || '}' AS payload
FROM requested r JOIN follow_edges e ON e.src_id = r.user_id AND e.dst_id <> r.user_id
JOIN prof p ON p.user_id = e.dst_id
