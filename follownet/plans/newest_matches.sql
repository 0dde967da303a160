-- include search_views
SELECT keyword, status_id, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 500
