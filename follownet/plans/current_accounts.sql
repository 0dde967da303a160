-- The newest snapshot per account, as an upsert or a stream of snapshots
-- must leave it.
SELECT user_id, screen_name, followers_count, is_protected, status.text AS latest_status_text,
       fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn
  FROM accounts) t
WHERE rn = 1
