WITH standard AS ({standard_listings}), clean AS ({clean_standard}),
s AS (SELECT
  COUNT(rating) AS rc, AVG(rating) AS ra, STDDEV_SAMP(rating) AS rs, MIN(rating) AS rmin, MAX(rating) AS rmax,
  COUNT(year) AS yc, AVG(year) AS ya, STDDEV_SAMP(year) AS ys, MIN(year) AS ymin, MAX(year) AS ymax,
  COUNT(votes) AS vc, AVG(votes) AS va, STDDEV_SAMP(votes) AS vs, MIN(votes) AS vmin, MAX(votes) AS vmax
  FROM clean)
SELECT 'count' AS summary, CAST(rc AS DOUBLE) AS rating, CAST(yc AS DOUBLE) AS year, CAST(vc AS DOUBLE) AS votes FROM s
UNION ALL SELECT 'mean', ra, ya, va FROM s
UNION ALL SELECT 'stddev', rs, ys, vs FROM s
UNION ALL SELECT 'min', rmin, CAST(ymin AS DOUBLE), CAST(vmin AS DOUBLE) FROM s
UNION ALL SELECT 'max', rmax, CAST(ymax AS DOUBLE), CAST(vmax AS DOUBLE) FROM s
