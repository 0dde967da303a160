-- Shared definitions of lookups: current profiles, normalised seed requests
-- and the distinct key tokens of every lookup batch.
WITH prof AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn
    FROM accounts) t
  WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
    FROM posts) t
  WHERE rn = 1
), req AS (
  SELECT DISTINCT regexp_replace(
           regexp_replace(screen_name,
             '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'),
           '^@', '') AS request
  FROM seed_requests
), requested AS (
  SELECT DISTINCT p.user_id FROM req r JOIN prof p
    ON lower(r.request) = lower(p.screen_name) AND r.request <> ''
), toks AS (
  SELECT DISTINCT batch_id, kind, token FROM (
    SELECT batch_id, kind,
           regexp_replace(unnest(string_split(keys, ',')),
             '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS token
    FROM lookup_batches) t
  WHERE token <> ''
), keys AS (
  SELECT batch_id, kind, token,
         CASE WHEN kind = 'ids' AND regexp_full_match(token, '[+-]?[0-9]+')
              THEN TRY_CAST(token AS BIGINT) END AS key_id
  FROM toks
), by_id AS (
  SELECT DISTINCT k.batch_id, p.user_id FROM keys k JOIN prof p ON p.user_id = k.key_id
  WHERE k.kind = 'ids'
), by_name AS (
  SELECT DISTINCT k.batch_id, p.user_id FROM keys k JOIN prof p
    ON lower(k.token) = lower(p.screen_name)
  WHERE k.kind <> 'ids'
), queries AS (
  SELECT DISTINCT query,
         lower(regexp_replace(query,
           '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) AS needle
  FROM user_queries
), user_hits AS (
  SELECT query, user_id, rk FROM (
    SELECT q.query, p.user_id,
           row_number() OVER (PARTITION BY q.query ORDER BY p.followers_count DESC, p.user_id) AS rk
    FROM queries q JOIN prof p
      ON q.needle <> '' AND (contains(lower(p.screen_name), q.needle)
                             OR coalesce(contains(lower(p.name), q.needle), false)
                             OR coalesce(contains(lower(p.description), q.needle), false))) t
  WHERE rk <= 980
)
