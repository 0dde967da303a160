-- The newest fetch per post, as an upsert or a stream of fetches must leave it.
SELECT status_id, author.id AS user_id, text, retweet_count, created_at, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
  FROM posts) t
WHERE rn = 1
