-- include crawl_views
, keys AS (
  SELECT seed_id, seed_id AS key_id FROM seeds
  UNION SELECT seed_id, friend_id FROM expanded
), sets AS (
  SELECT seed_id, seed_id AS key_id, user_id AS dst_id FROM hop1
  UNION SELECT seed_id, src_id, dst_id FROM hop2
), lines AS (
  SELECT k.seed_id, k.key_id, 'key:User{id=' || CAST(k.key_id AS VARCHAR) || ', screenName='
         || coalesce(p.screen_name, 'null') || '}' AS raw
  FROM keys k LEFT JOIN prof p ON p.user_id = k.key_id
  UNION ALL
  SELECT s.seed_id, s.key_id, 'follows:User{id=' || CAST(s.dst_id AS VARCHAR) || ', screenName='
         || coalesce(p.screen_name, 'null') || '}'
  FROM sets s LEFT JOIN prof p ON p.user_id = s.dst_id
)
SELECT DISTINCT seed_id, key_id,
       replace(replace(replace(raw, chr(10), ''), '"', ''), chr(9), ' ') AS line
FROM lines
