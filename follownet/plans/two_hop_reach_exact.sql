-- Exact counts behind the two-step reach estimate: per accepted seed, the
-- distinct accounts it follows, and the distinct accounts other than the
-- seed reachable in one or two follow steps.
-- include crawl_views
, one AS (
  SELECT s.seed_id, e.dst_id AS user_id FROM seeds s JOIN edges e ON e.src_id = s.seed_id
), two AS (
  SELECT o.seed_id, e.dst_id AS user_id FROM one o JOIN edges e ON e.src_id = o.user_id
), reach AS (
  SELECT seed_id, count(DISTINCT user_id) AS reach
  FROM (SELECT * FROM one UNION ALL SELECT * FROM two) t
  WHERE user_id <> seed_id GROUP BY seed_id
)
SELECT s.seed_id,
       (SELECT count(*) FROM one o WHERE o.seed_id = s.seed_id) AS direct,
       coalesce(r.reach, 0) AS reach
FROM seeds s LEFT JOIN reach r ON r.seed_id = s.seed_id
