-- include search_views
, owners AS (
  SELECT handle, user_id FROM (
    SELECT lower(screen_name) AS handle, user_id,
           row_number() OVER (PARTITION BY lower(screen_name) ORDER BY fetched_at DESC, user_id) AS rn
    FROM accounts) t
  WHERE rn = 1
), named AS (
  SELECT DISTINCT c.status_id, c.author.id AS author_id, c.created_at, o.user_id AS mentioned_id
  FROM (SELECT *, unnest(mentions) AS handle FROM cur) c
  JOIN owners o ON o.handle = lower(c.handle)
  JOIN prof p ON p.user_id = c.author.id AND NOT p.is_protected
  WHERE o.user_id <> c.author.id
), follow AS (
  SELECT DISTINCT src_id, dst_id FROM follow_edges
)
SELECT n.author_id, n.mentioned_id, count(*) AS posts, max(n.created_at) AS last_at,
       bool_or(f.src_id IS NOT NULL) AS follows, bool_or(b.src_id IS NOT NULL) AS followed_back
FROM named n
LEFT JOIN follow f ON f.src_id = n.author_id AND f.dst_id = n.mentioned_id
LEFT JOIN follow b ON b.src_id = n.mentioned_id AND b.dst_id = n.author_id
GROUP BY n.author_id, n.mentioned_id
