WITH standard AS ({standard_listings}), clean AS ({clean_standard}), tags AS ({tags_clean})
SELECT genre, year, COUNT(*) AS movie_count, {mean3(rating)} AS avg_rating
FROM tags WHERE year >= 1900 GROUP BY genre, year ORDER BY genre, year
