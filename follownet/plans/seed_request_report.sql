-- The crawl's run log: every resolved request with its state, and for
-- accepted seeds the number of friends and of discovered accounts.
-- include crawl_views
, counts AS (
  SELECT s.seed_id,
         (SELECT count(*) FROM friends f WHERE f.seed_id = s.seed_id) AS n_friends,
         (SELECT count(*) FROM universe u WHERE u.seed_id = s.seed_id) AS n_universe
  FROM seeds s
)
SELECT r.request, r.seed_id, r.state, c.n_friends, c.n_universe
FROM resolved r LEFT JOIN counts c ON c.seed_id = r.seed_id AND r.state = 'ok'
