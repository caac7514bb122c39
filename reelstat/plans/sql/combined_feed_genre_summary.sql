WITH standard AS ({standard_listings}), clean AS ({clean_standard}), tags AS ({tags_clean}),
feed_standard AS ({standard_feed}), feed_clean AS ({clean_feed}), feed_tags AS ({tags_feed}),
all_tags AS (SELECT * FROM tags UNION ALL SELECT * FROM feed_tags)
SELECT genre, COUNT(*) AS movie_count,
       {mean3(rating)} AS avg_rating,
       {round3(STDDEV_SAMP(rating))} AS std_rating
FROM all_tags GROUP BY genre
ORDER BY avg_rating DESC, movie_count DESC, genre ASC
