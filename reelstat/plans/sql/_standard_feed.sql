-- Partner feed on the standard schema.
SELECT
  CAST(movie_id AS VARCHAR) AS movie_id,
  name AS title,
  CAST(score_avg AS DOUBLE) AS rating,
  category AS genres,
  TRY_CAST(NULLIF(regexp_extract(CAST(release_year AS VARCHAR), '(19|20)[0-9]{2}', 0), '') AS INTEGER) AS year,
  CAST(comment_num AS BIGINT) AS votes
FROM movie_feed
