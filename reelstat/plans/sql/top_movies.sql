WITH standard AS ({standard_listings}), clean AS ({clean_standard})
SELECT movie_id, title, rating, year, genres, votes FROM clean
ORDER BY rating DESC, coalesce(votes, 0) DESC, movie_id ASC NULLS FIRST, title ASC NULLS FIRST,
         genres ASC NULLS FIRST, year ASC NULLS FIRST, votes ASC NULLS FIRST
LIMIT 10
