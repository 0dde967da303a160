-- Exact counts behind the keyword authorship estimate: per keyword with an
-- eligible match, its distinct authors and its matching posts.
-- include search_views
SELECT keyword, count(DISTINCT user_id) AS authors, count(*) AS posts
FROM matches GROUP BY keyword
