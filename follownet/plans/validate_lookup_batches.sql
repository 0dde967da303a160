-- include lookup_views
SELECT batch_id, kind, token, kind <> 'ids' OR key_id IS NOT NULL AS valid FROM keys
