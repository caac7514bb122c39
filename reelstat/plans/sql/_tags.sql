SELECT movie_id, title, rating, genres, year, votes, CASE WHEN piece = '' THEN 'Unknown' ELSE piece END AS genre
FROM (
  SELECT *, unnest(regexp_split_to_array(regexp_replace(genres, '[ \t\n\r\f\x0B]', '', 'g'), '[/|,，、;；]+')) AS piece
  FROM {source}
)
