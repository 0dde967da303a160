-- include lookup_views
SELECT user_id,
       replace(replace(replace('User{id=' || CAST(user_id AS VARCHAR) || ', screenName=' || screen_name || '}',
               chr(10), ''), '"', ''), chr(9), ' ') AS payload
FROM prof
