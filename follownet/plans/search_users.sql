-- include lookup_views
SELECT query, user_id, CAST(rk AS INTEGER) AS rank FROM user_hits
