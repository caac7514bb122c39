WITH state AS (
  SELECT kv_key, arg_max(kv_value, (ts, write_id)) AS kv_value FROM kv_writes WHERE kv_value IS NOT NULL GROUP BY kv_key)
SELECT k.kv_key, s.kv_value FROM (SELECT DISTINCT kv_key FROM kv_reads) k LEFT JOIN state s ON k.kv_key = s.kv_key
