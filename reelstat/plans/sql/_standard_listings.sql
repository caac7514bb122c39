-- Crawled listings on the standard schema: score, year and votes parsed from text.
SELECT
  movie_id,
  title,
  CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         OR lower(trim(rating, ' ')) = 'nan'
       THEN TRY_CAST(trim(rating, ' ') AS DOUBLE) END AS rating,
  genres,
  TRY_CAST(NULLIF(regexp_extract(release_date, '(19|20)[0-9]{2}', 0), '') AS INTEGER) AS year,
  TRY_CAST(NULLIF(regexp_replace(votes, '[^0-9]', '', 'g'), '') AS BIGINT) AS votes
FROM movie_listings
