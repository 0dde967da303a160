-- include crawl_views
SELECT s.seed_id,
       (SELECT count(*) FROM friends f WHERE f.seed_id = s.seed_id) AS n_friends,
       (SELECT count(*) FROM universe u WHERE u.seed_id = s.seed_id) AS n_universe
FROM seeds s
