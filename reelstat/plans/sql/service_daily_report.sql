WITH requests AS (
  SELECT DISTINCT 'POST /api/kv' AS endpoint, write_id AS id, ts, client_addr, kv_value IS NULL AS rejected FROM kv_writes
  UNION ALL SELECT DISTINCT 'GET /api/kv', read_id, ts, client_addr, FALSE FROM kv_reads
  UNION ALL SELECT DISTINCT 'GET /api/count', hit_id, ts, client_addr, FALSE FROM counter_hits),
dated AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM requests)
SELECT day, coalesce(endpoint, 'all') AS endpoint, COUNT(*) AS requests, COUNT(*) FILTER (rejected) AS rejected, COUNT(DISTINCT client_addr) AS clients
FROM dated GROUP BY GROUPING SETS ((day, endpoint), (day))
