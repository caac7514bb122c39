SELECT movie_id, title, rating, coalesce(genres, 'Unknown') AS genres, coalesce(year, -1) AS year, votes
FROM {source}
WHERE title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
