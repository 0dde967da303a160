SELECT src_id, dst_id, min(list_pos) AS list_pos, min(fetched_at) AS first_fetched_at
FROM follow_edges WHERE src_id <> dst_id GROUP BY src_id, dst_id
