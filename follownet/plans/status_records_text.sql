-- include lookup_views
SELECT author.id AS user_id, status_id,
       'Status{id=' || CAST(status_id AS VARCHAR) || ', text=' || coalesce(text, 'null') || '}' AS payload,
       replace(replace(replace(CAST(author.id AS VARCHAR) || ',Status{id=' || CAST(status_id AS VARCHAR)
               || ', text=' || coalesce(text, 'null') || '}', chr(10), ''), '"', ''), chr(9), ' ') AS line
FROM cur
