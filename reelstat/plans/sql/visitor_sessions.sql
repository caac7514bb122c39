WITH once AS (SELECT DISTINCT hit_id, client_addr, counter, ts FROM counter_hits WHERE client_addr IS NOT NULL),
gaps AS (SELECT *, lag(ts) OVER w AS before FROM once WINDOW w AS (PARTITION BY client_addr ORDER BY ts, hit_id)),
numbered AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY client_addr ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps)
SELECT client_addr, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS hits, COUNT(DISTINCT counter) AS counters,
  arg_min(counter, (ts, hit_id)) AS entry_counter, arg_max(counter, (ts, hit_id)) AS exit_counter
FROM numbered GROUP BY client_addr, session
