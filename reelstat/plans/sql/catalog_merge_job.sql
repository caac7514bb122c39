WITH listings AS (
  SELECT
    movie_id, title,
    CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(rating, ' ') AS DOUBLE) END AS rating,
    genres,
    TRY_CAST(NULLIF(regexp_extract(release_date, '(19|20)[0-9]{2}', 0), '') AS INTEGER) AS year,
    TRY_CAST(NULLIF(regexp_replace(votes, '[^0-9]', '', 'g'), '') AS BIGINT) AS votes,
    crawled_at AS dated, TRUE AS listed
  FROM movie_listings),
feed AS (
  SELECT f.*, m.updated_at AS dated, FALSE AS listed
  FROM ({standard_feed}) f JOIN (SELECT DISTINCT CAST(movie_id AS VARCHAR) AS movie_id, updated_at FROM movie_feed) m USING (movie_id)),
every AS (SELECT trim(movie_id, ' ') AS id, * FROM (SELECT * FROM listings UNION ALL SELECT * FROM feed)),
merged AS (
  SELECT id AS movie_id,
    arg_max(title, (dated, title)) FILTER (trim(title, ' ') <> '') AS title,
    arg_max(rating, (dated, rating)) FILTER (NOT isnan(rating)) AS rating,
    arg_max(genres, (dated, genres)) FILTER (trim(genres, ' ') <> '') AS genres,
    arg_max(year, (dated, year)) FILTER (year IS NOT NULL) AS year,
    arg_max(votes, (dated, votes)) FILTER (votes IS NOT NULL) AS votes,
    bool_or(listed) AS in_listings, bool_or(NOT listed) AS in_feed
  FROM every WHERE id <> '' GROUP BY id)
SELECT movie_id, title, rating, coalesce(genres, 'Unknown') AS genres, coalesce(year, -1) AS year, votes, in_listings, in_feed
FROM merged WHERE title IS NOT NULL AND rating IS NOT NULL
