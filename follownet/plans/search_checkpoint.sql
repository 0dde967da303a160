-- include search_views
SELECT keyword, min(status_id) AS oldest_id, min(status_id) - 1 AS max_id, count(*) AS n
FROM ranked WHERE rk <= 500 GROUP BY keyword
