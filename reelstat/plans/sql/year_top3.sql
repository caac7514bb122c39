WITH standard AS ({standard_listings}), clean AS ({clean_standard}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY rating DESC, coalesce(votes, 0) DESC,
            movie_id ASC NULLS FIRST, title ASC NULLS FIRST, votes ASC NULLS FIRST) AS INTEGER) AS rank_in_year
  FROM clean WHERE year >= 1900)
SELECT year, rank_in_year, movie_id, title, rating, votes FROM ranked WHERE rank_in_year <= 3
ORDER BY year, rank_in_year
