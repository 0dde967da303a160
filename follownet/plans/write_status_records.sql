-- include crawl_views
, cur AS (
  SELECT status_id, author.id AS user_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
    FROM posts) t
  WHERE rn = 1
), ranked AS (
  SELECT user_id, status_id, text FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY c.status_id DESC) AS rk
    FROM cur c JOIN prof p ON p.user_id = c.user_id AND NOT p.is_protected) t
  WHERE rk <= 600
)
SELECT DISTINCT r.user_id, r.status_id,
       replace(replace(replace(CAST(r.user_id AS VARCHAR) || ',Status{id=' || CAST(r.status_id AS VARCHAR)
               || ', text=' || coalesce(r.text, 'null') || '}', chr(10), ''), '"', ''), chr(9), ' ') AS line
FROM ranked r WHERE r.user_id IN (SELECT user_id FROM universe)
