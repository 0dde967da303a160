-- include lookup_views
SELECT b.batch_id, p.user_id,
       CASE WHEN p.is_protected THEN 'Protected User: @' || p.screen_name
            ELSE 'User{id=' || CAST(p.user_id AS VARCHAR) || ', screenName=' || p.screen_name || '}'
       END AS label
FROM (SELECT * FROM by_id UNION SELECT * FROM by_name) b JOIN prof p ON p.user_id = b.user_id
