WITH known AS (SELECT DISTINCT user_id FROM accounts),
pairs AS (SELECT DISTINCT src_id, dst_id FROM follow_edges)
SELECT 'edge_src' AS kind, src_id AS row_key, dst_id AS other_id, src_id AS missing_id
FROM pairs WHERE src_id NOT IN (SELECT user_id FROM known)
UNION ALL
SELECT 'edge_dst', src_id, dst_id, dst_id
FROM pairs WHERE dst_id NOT IN (SELECT user_id FROM known)
UNION ALL
SELECT DISTINCT 'post_author', status_id, CAST(NULL AS BIGINT), author.id
FROM posts WHERE author.id IS NOT NULL AND author.id NOT IN (SELECT user_id FROM known)
