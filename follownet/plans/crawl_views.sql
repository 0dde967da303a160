-- Shared definitions of the crawl: current profiles, resolved seeds, the clean
-- edge list, both hops, friends and the universe, with the default threshold
-- of 1000 followers and a fan-out of 2.
WITH RECURSIVE prof AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn
    FROM accounts) t
  WHERE rn = 1
), req AS (
  SELECT DISTINCT regexp_replace(
           regexp_replace(screen_name,
             '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'),
           '^@', '') AS request
  FROM seed_requests
), resolved AS (
  SELECT r.request, p.user_id AS seed_id,
         CASE WHEN p.user_id IS NULL THEN 'not_found'
              WHEN p.status IS NOT NULL THEN 'ok' ELSE 'no_status' END AS state
  FROM req r LEFT JOIN prof p ON lower(r.request) = lower(p.screen_name) AND r.request <> ''
), seeds AS (
  SELECT DISTINCT seed_id FROM resolved WHERE state = 'ok'
), edges AS (
  SELECT src_id, dst_id, min(list_pos) AS list_pos
  FROM follow_edges WHERE src_id <> dst_id GROUP BY src_id, dst_id
), hop1 AS (
  SELECT s.seed_id, e.dst_id AS user_id, e.list_pos, p.screen_name, p.followers_count,
         p.is_protected
  FROM seeds s JOIN edges e ON e.src_id = s.seed_id
  JOIN prof p ON p.user_id = e.dst_id
  WHERE p.followers_count <= 1000
), friends AS (
  SELECT h.* FROM hop1 h
  WHERE EXISTS (SELECT 1 FROM edges e WHERE e.src_id = h.user_id AND e.dst_id = h.seed_id)
), expanded AS (
  SELECT seed_id, user_id AS friend_id FROM friends WHERE NOT is_protected
), capped AS (
  SELECT src_id, dst_id FROM (
    SELECT src_id, dst_id,
           row_number() OVER (PARTITION BY src_id ORDER BY list_pos, dst_id) AS rk
    FROM edges WHERE src_id IN (SELECT friend_id FROM expanded)) t
  WHERE rk <= 2
), hop2 AS (
  SELECT x.seed_id, c.src_id, c.dst_id
  FROM expanded x JOIN capped c ON c.src_id = x.friend_id
  JOIN prof p ON p.user_id = c.dst_id
  WHERE p.status IS NOT NULL
), universe AS (
  SELECT seed_id, seed_id AS user_id FROM seeds
  UNION SELECT seed_id, user_id FROM hop1
  UNION SELECT seed_id, dst_id FROM hop2
)
