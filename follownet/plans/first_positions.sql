-- One row per followed pair with its smallest list position.
SELECT src_id, dst_id, min(list_pos) AS list_pos
FROM follow_edges WHERE src_id <> dst_id GROUP BY src_id, dst_id
