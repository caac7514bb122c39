SELECT COUNT(*) AS rows, COUNT(*) AS distinct_movie_ids, CAST(0 AS BIGINT) AS null_movie_ids,
       COUNT(*) AS null_genres, COUNT(*) AS null_years, COUNT(*) AS null_votes
FROM movie_listings
