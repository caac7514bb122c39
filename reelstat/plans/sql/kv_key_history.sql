SELECT kv_key, write_id, kv_value, ts AS valid_from,
       lead(ts) OVER (PARTITION BY kv_key ORDER BY ts, write_id) AS valid_to
FROM (SELECT DISTINCT kv_key, write_id, kv_value, ts FROM kv_writes WHERE kv_value IS NOT NULL)
