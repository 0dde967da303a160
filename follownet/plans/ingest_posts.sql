SELECT status_id, author.id AS user_id, author.screen_name AS author_name, text, source,
       retweet_count, CAST(coalesce(len(mentions), 0) AS INTEGER) AS mention_count, lang,
       created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
  FROM posts) t
WHERE rn = 1
