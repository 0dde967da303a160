-- include lookup_views
SELECT user_id,
       CASE WHEN is_protected THEN 'Protected User: @' || screen_name
            ELSE 'User{id=' || CAST(user_id AS VARCHAR) || ', screenName=' || screen_name || '}'
       END AS label
FROM prof
