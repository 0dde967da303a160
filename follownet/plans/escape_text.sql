-- include search_views
SELECT status_id,
       replace(replace(replace(text, chr(10), '\n'), chr(9), '\t'), '"', '''') AS text,
       replace(replace(replace(source, chr(10), '\n'), chr(9), '\t'), '"', '''') AS source
FROM cur
