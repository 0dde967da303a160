WITH RECURSIVE cur AS (
  SELECT status_id, in_reply_to_status_id AS up FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
    FROM posts) t
  WHERE rn = 1
), parents AS (
  SELECT c.status_id, c.up IS NOT NULL AND p.status_id IS NULL AS parent_missing, p.status_id AS parent
  FROM cur c LEFT JOIN cur p ON p.status_id = c.up AND p.status_id < c.status_id
), placed AS (
  SELECT status_id, status_id AS thread_id, 0 AS depth FROM parents WHERE parent IS NULL
  UNION ALL
  SELECT c.status_id, p.thread_id, p.depth + 1 FROM placed p JOIN parents c ON c.parent = p.status_id
)
SELECT p.status_id, p.thread_id, p.depth, count(*) OVER (PARTITION BY p.thread_id) AS thread_size, c.parent_missing
FROM placed p JOIN parents c ON c.status_id = p.status_id
