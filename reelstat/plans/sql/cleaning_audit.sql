WITH standard AS ({standard_listings})
SELECT COUNT(*) AS raw_count,
       COUNT(*) FILTER (WHERE title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)) AS cleaned_count,
       COUNT(*) FILTER (WHERE NOT (title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))) AS removed
FROM standard
