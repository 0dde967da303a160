-- include search_views
SELECT status_id, replace(replace(replace(text, chr(10), ''), '"', ''), chr(9), ' ') AS text
FROM cur
