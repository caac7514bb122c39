WITH standard AS ({standard_listings}), clean AS ({clean_standard}), tags AS ({tags_clean})
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, coalesce(votes, 0) DESC,
            movie_id ASC NULLS FIRST, title ASC NULLS FIRST, year ASC NULLS FIRST, votes ASC NULLS FIRST) AS INTEGER)
         AS rank_in_genre,
       movie_id, title, rating, year, votes
FROM tags
