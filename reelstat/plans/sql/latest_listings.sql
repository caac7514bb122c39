WITH standard AS (
  SELECT
    trim(movie_id, ' ') AS movie_id,
    title,
    CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR lower(trim(rating, ' ')) = 'nan'
         THEN TRY_CAST(trim(rating, ' ') AS DOUBLE) END AS rating,
    genres,
    TRY_CAST(NULLIF(regexp_extract(release_date, '(19|20)[0-9]{2}', 0), '') AS INTEGER) AS year,
    TRY_CAST(NULLIF(regexp_replace(votes, '[^0-9]', '', 'g'), '') AS BIGINT) AS votes,
    crawled_at,
    page_url
  FROM movie_listings
)
SELECT movie_id, title, rating, genres, year, votes, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC NULLS LAST, page_url DESC NULLS LAST,
         title DESC NULLS LAST, rating DESC NULLS LAST, genres DESC NULLS LAST, year DESC NULLS LAST,
         votes DESC NULLS LAST) AS rn
  FROM standard WHERE movie_id IS NOT NULL AND movie_id <> '')
WHERE rn = 1
