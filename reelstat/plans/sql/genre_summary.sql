WITH standard AS ({standard_listings}), clean AS ({clean_standard}), tags AS ({tags_clean})
SELECT genre, COUNT(*) AS movie_count,
       {mean3(rating)} AS avg_rating,
       {round3(STDDEV_SAMP(rating))} AS std_rating
FROM tags GROUP BY genre
ORDER BY avg_rating DESC, movie_count DESC, genre ASC
