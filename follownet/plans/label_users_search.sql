-- include lookup_views
SELECT user_id,
       CASE WHEN status IS NOT NULL THEN '@' || screen_name || ' - ' || coalesce(status.text, 'null')
            ELSE '@' || screen_name END AS label
FROM prof
