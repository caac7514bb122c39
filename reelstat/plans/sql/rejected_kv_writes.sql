SELECT DISTINCT write_id, ts, kv_key, content_type, client_addr FROM kv_writes WHERE kv_value IS NULL
