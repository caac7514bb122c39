SELECT counter, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS DATE) AS day,
       COUNT(*) AS hits
FROM (SELECT DISTINCT hit_id, counter, ts FROM counter_hits)
GROUP BY 1, 2
