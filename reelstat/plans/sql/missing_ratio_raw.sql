SELECT {missing(movie_id)} AS movie_id, {missing(title)} AS title, {missing(rating)} AS rating,
       {missing(genres)} AS genres, {missing(release_date)} AS release_date, {missing(votes)} AS votes,
       {missing(director)} AS director, {missing(synopsis)} AS synopsis, {missing(page_url)} AS page_url,
       {round4(AVG(CASE WHEN crawled_at IS NULL THEN 1 ELSE 0 END))} AS crawled_at
FROM movie_listings
