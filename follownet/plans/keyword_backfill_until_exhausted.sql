-- include search_views
SELECT keyword, status_id, CAST(ceil(rk / 500.0) AS INTEGER) AS round FROM ranked
