-- include lookup_views
SELECT user_id, status_id, '@' || screen_name || ' - ' || text AS label,
       'Status{id=' || CAST(status_id AS VARCHAR) || ', text=' || text || '}' AS payload
FROM (
  SELECT p.user_id, c.status_id, p.screen_name, c.text,
         row_number() OVER (PARTITION BY p.user_id ORDER BY c.status_id DESC) AS rk
  FROM requested r JOIN prof p ON p.user_id = r.user_id AND NOT p.is_protected
  JOIN cur c ON c.author.id = p.user_id) t
WHERE rk <= 1200
