-- Shared definitions of keyword search: current profiles, the newest fetch of
-- each post, keyword tokens, and every eligible (keyword, post) match. Lower
-- casing follows Unicode's final-sigma rule: a capital sigma ending a word
-- becomes the final form, so a sigma closing a token is mapped to it here.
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
), kw AS (
  SELECT keyword, list_distinct(list_transform(regexp_extract_all(lower(keyword), '[\p{L}\p{N}_]+'),
           lambda t: regexp_replace(t, '(\pL)σ$', '\1ς'))) AS toks
  FROM (SELECT DISTINCT keyword FROM search_terms) t
), ptok AS (
  SELECT c.status_id, c.author.id AS user_id,
         list_distinct(list_transform(regexp_extract_all(lower(c.text), '[\p{L}\p{N}_]+'),
           lambda t: regexp_replace(t, '(\pL)σ$', '\1ς'))) AS toks
  FROM cur c JOIN prof p ON p.user_id = c.author.id AND NOT p.is_protected
), matches AS (
  SELECT k.keyword, p.status_id, p.user_id
  FROM kw k JOIN ptok p ON len(k.toks) > 0 AND list_has_all(p.toks, k.toks)
), ranked AS (
  SELECT keyword, status_id, user_id,
         row_number() OVER (PARTITION BY keyword ORDER BY status_id DESC) AS rk
  FROM matches
), records AS (
  SELECT m.keyword, m.status_id, p.screen_name,
         replace(replace(replace(c.text, chr(10), '\n'), chr(9), '\t'), '"', '''') AS text,
         c.retweet_count,
         replace(replace(replace(c.source, chr(10), '\n'), chr(9), '\t'), '"', '''') AS source,
         CAST(coalesce(len(c.mentions), 0) AS INTEGER) AS mention_count,
         m.user_id
  FROM matches m JOIN cur c ON c.status_id = m.status_id JOIN prof p ON p.user_id = m.user_id
)
