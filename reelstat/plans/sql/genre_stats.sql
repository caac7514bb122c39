WITH standard AS ({standard_listings}), clean AS ({clean_standard}), tags AS ({tags_clean})
SELECT genre, COUNT(*) AS genre_movie_count, {mean3(rating)} AS genre_avg_rating
FROM tags GROUP BY genre
