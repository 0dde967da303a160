WITH snapshots AS (
  SELECT DISTINCT user_id, fetched_at, screen_name, is_protected, status IS NOT NULL AS has_status FROM accounts
), marked AS (
  SELECT *, lag((screen_name, is_protected, has_status)) OVER w IS DISTINCT FROM (screen_name, is_protected, has_status) AS starts
  FROM snapshots WINDOW w AS (PARTITION BY user_id ORDER BY fetched_at)
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY fetched_at) AS version FROM marked
), versions AS (
  SELECT user_id, CAST(version AS INTEGER) AS version, first(screen_name) AS screen_name, first(is_protected) AS is_protected,
         first(has_status) AS has_status, min(fetched_at) AS valid_from, count(*) AS snapshots
  FROM numbered GROUP BY user_id, version
)
SELECT user_id, version, screen_name, is_protected, has_status, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, snapshots
FROM versions
