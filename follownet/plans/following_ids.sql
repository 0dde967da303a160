-- include crawl_views
SELECT src_id, dst_id, CAST(rk AS INTEGER) AS rank FROM (
  SELECT src_id, dst_id, row_number() OVER (PARTITION BY src_id ORDER BY list_pos, dst_id) AS rk
  FROM edges) t
WHERE rk <= 2
