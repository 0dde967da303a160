-- include search_views
, daily AS (
  SELECT m.keyword, CAST(c.created_at AS DATE) AS day, count(*) AS posts, count(DISTINCT m.user_id) AS authors
  FROM matches m JOIN cur c ON c.status_id = m.status_id GROUP BY 1, 2
), days AS (
  SELECT keyword, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY keyword
), filled AS (
  SELECT d.keyword, d.day, coalesce(a.posts, 0) AS posts, coalesce(a.authors, 0) AS authors
  FROM days d LEFT JOIN daily a ON a.keyword = d.keyword AND a.day = d.day
)
SELECT f.*, (SELECT avg(b.posts) FROM filled b
             WHERE b.keyword = f.keyword AND b.day < f.day AND b.day >= f.day - 7) AS week_before
FROM filled f
