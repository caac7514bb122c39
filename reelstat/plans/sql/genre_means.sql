WITH standard AS ({standard_listings}), clean AS ({clean_standard}), tags AS ({tags_clean})
SELECT genre, COUNT(*) AS movie_count, AVG(rating) AS avg_rating
FROM tags GROUP BY genre ORDER BY ROUND(SUM(CAST(rating AS DECIMAL(38,10))) / COUNT(*), 9) DESC, genre ASC
