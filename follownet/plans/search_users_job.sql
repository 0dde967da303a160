-- include lookup_views
SELECT h.query, h.user_id, CAST(h.rk AS INTEGER) AS rank,
       CASE WHEN p.status IS NOT NULL THEN '@' || p.screen_name || ' - ' || coalesce(p.status.text, 'null')
            ELSE '@' || p.screen_name END AS label
FROM user_hits h JOIN prof p ON p.user_id = h.user_id
