-- include lookup_views
SELECT c.status_id, '@' || p.screen_name || ' - ' || c.text AS label
FROM cur c JOIN prof p ON p.user_id = c.author.id
