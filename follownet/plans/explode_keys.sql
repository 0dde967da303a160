-- include lookup_views
SELECT batch_id, token, key_id FROM keys
