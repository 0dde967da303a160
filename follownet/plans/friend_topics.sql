-- A capital dotted I becomes an i and a combining dot in lower case, which ends a word.
-- include crawl_views
, cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
    FROM posts) t
  WHERE rn = 1
), readable AS (
  SELECT c.author.id AS user_id, c.text FROM cur c JOIN prof p ON p.user_id = c.author.id AND NOT p.is_protected
), used AS (
  SELECT DISTINCT user_id, regexp_replace(unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+')), '(\pL)σ$', '\1ς') AS term
  FROM readable
), known_by AS (
  SELECT term, count(*) AS df FROM used GROUP BY term
), shared AS (
  SELECT f.seed_id, u.term, count(*) AS friends
  FROM friends f JOIN used u ON u.user_id = f.user_id GROUP BY 1, 2 HAVING count(*) >= 2
), scored AS (
  SELECT s.seed_id, s.term, s.friends,
         round(s.friends * ln((SELECT count(DISTINCT user_id) FROM readable) / k.df), 6) AS score
  FROM shared s JOIN known_by k ON k.term = s.term
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY score DESC, term) AS INTEGER) AS rank FROM scored) t
WHERE rank <= 20
