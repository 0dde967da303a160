-- Per account: distinct snapshots, follower count at the first and newest
-- snapshot, its change, range, and how it moved against the threshold of
-- 1000 followers.
WITH snaps AS (
  SELECT DISTINCT user_id, fetched_at, followers_count FROM accounts
), per_user AS (
  SELECT user_id, count(*) AS snapshots,
         arg_min(followers_count, fetched_at) AS first_followers,
         arg_max(followers_count, fetched_at) AS last_followers,
         min(followers_count) AS min_followers, max(followers_count) AS max_followers
  FROM snaps GROUP BY user_id
)
SELECT user_id, snapshots, first_followers, last_followers,
       last_followers - first_followers AS change, min_followers, max_followers,
       CASE WHEN first_followers <= 1000 AND last_followers > 1000 THEN 'became_celebrity'
            WHEN first_followers > 1000 AND last_followers <= 1000 THEN 'left_celebrity'
            WHEN min_followers <= 1000 AND max_followers > 1000 THEN 'crossed_and_returned'
            ELSE 'steady' END AS crossing
FROM per_user
