WITH standard AS ({standard_listings})
SELECT * FROM standard WHERE title IS NULL OR rating IS NULL OR isnan(rating)
