WITH standard AS ({standard_listings}), clean AS ({clean_standard}), tags AS ({tags_clean}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, coalesce(votes, 0) DESC,
            movie_id ASC NULLS FIRST, title ASC NULLS FIRST, year ASC NULLS FIRST, votes ASC NULLS FIRST) AS INTEGER)
         AS rank_in_genre
  FROM tags),
stats AS (SELECT genre, COUNT(*) AS genre_movie_count, {mean3(rating)} AS genre_avg_rating FROM tags GROUP BY genre)
SELECT r.genre, r.rank_in_genre, r.title, r.rating, r.year, s.genre_movie_count, s.genre_avg_rating
FROM ranked r LEFT JOIN stats s ON r.genre = s.genre
WHERE r.rank_in_genre <= 3
ORDER BY r.genre, r.rank_in_genre
