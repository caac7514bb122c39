WITH standard AS ({standard_listings})
SELECT {missing(movie_id)} AS movie_id, {missing(title)} AS title,
       {round4(AVG(CASE WHEN rating IS NULL THEN 1 ELSE 0 END))} AS rating,
       {missing(genres)} AS genres,
       {round4(AVG(CASE WHEN year IS NULL THEN 1 ELSE 0 END))} AS year,
       {round4(AVG(CASE WHEN votes IS NULL THEN 1 ELSE 0 END))} AS votes
FROM standard
