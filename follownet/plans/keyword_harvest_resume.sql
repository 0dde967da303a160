-- include search_views
, bound AS (
  SELECT k.keyword, min(c.max_id) AS max_id
  FROM kw k JOIN search_cursors c
    ON lower(regexp_replace(k.keyword, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'))
     = lower(regexp_replace(c.keyword, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'))
  GROUP BY k.keyword
), below AS (
  SELECT m.keyword, m.status_id,
         row_number() OVER (PARTITION BY m.keyword ORDER BY m.status_id DESC) AS rk
  FROM matches m LEFT JOIN bound b ON b.keyword = m.keyword
  WHERE b.max_id IS NULL OR m.status_id <= b.max_id
)
SELECT r.keyword, r.status_id, r.screen_name, r.text, r.retweet_count, r.source, r.mention_count
FROM records r JOIN below k ON k.keyword = r.keyword AND k.status_id = r.status_id
WHERE k.rk <= 500
