WITH cols AS (
  SELECT column_name AS original, ordinal_position AS pos,
         trim(regexp_replace(lower(trim(column_name)), '[\s\-./()（）]+', '_', 'g'), '_') AS norm
  FROM information_schema.columns WHERE table_name = '{table}'),
named AS (
  SELECT norm, arg_max(original, pos) AS original, min(pos) AS first_pos FROM cols WHERE norm <> '' GROUP BY norm),
-- Header aliases of each standard field, in priority order.
aliases(field, alias, alias_pos) AS (VALUES
  ('movie_id', 'movie_id', 1), ('movie_id', 'movieid', 2), ('movie_id', 'id', 3), ('movie_id', '电影id', 4),
  ('movie_id', '影片id', 5),
  ('title', 'title', 1), ('title', 'name', 2), ('title', 'movie_name', 3), ('title', '片名', 4), ('title', '电影名', 5),
  ('title', '影片名', 6),
  ('rating', 'rating', 1), ('rating', 'score', 2), ('rating', 'rate', 3), ('rating', 'douban_score', 4),
  ('rating', '评分', 5), ('rating', '豆瓣评分', 6),
  ('genres', 'genre', 1), ('genres', 'genres', 2), ('genres', 'type', 3), ('genres', 'types', 4),
  ('genres', 'category', 5), ('genres', '类型', 6), ('genres', '类别', 7),
  ('year', 'year', 1), ('year', 'release_year', 2), ('year', 'date', 3), ('year', 'release_date', 4),
  ('year', '年份', 5), ('year', '上映年份', 6), ('year', '上映日期', 7),
  ('votes', 'votes', 1), ('votes', 'vote', 2), ('votes', 'rating_num', 3), ('votes', 'comment_num', 4),
  ('votes', '评价人数', 5), ('votes', '评分人数', 6), ('votes', '评论人数', 7)),
exact AS (
  SELECT a.field, arg_min(n.original, a.alias_pos) AS original
  FROM aliases a JOIN named n ON n.norm = a.alias GROUP BY a.field),
fuzzy AS (
  SELECT DISTINCT a.field, n.original, n.first_pos
  FROM aliases a JOIN named n ON contains(n.norm, a.alias) OR contains(a.alias, n.norm)),
-- Exact matches bind first, then title and rating, then the optional fields, each among headers still free.
t0 AS (SELECT original FROM exact),
s_title AS (SELECT coalesce((SELECT original FROM exact WHERE field = 'title'),
  (SELECT original FROM fuzzy WHERE field = 'title' AND original NOT IN (SELECT original FROM t0)
   ORDER BY first_pos LIMIT 1)) AS original),
t1 AS (SELECT original FROM t0 UNION ALL SELECT original FROM s_title WHERE original IS NOT NULL),
s_rating AS (SELECT coalesce((SELECT original FROM exact WHERE field = 'rating'),
  (SELECT original FROM fuzzy WHERE field = 'rating' AND original NOT IN (SELECT original FROM t1)
   ORDER BY first_pos LIMIT 1)) AS original),
t2 AS (SELECT original FROM t1 UNION ALL SELECT original FROM s_rating WHERE original IS NOT NULL),
s_movie_id AS (SELECT coalesce((SELECT original FROM exact WHERE field = 'movie_id'),
  (SELECT original FROM fuzzy WHERE field = 'movie_id' AND original NOT IN (SELECT original FROM t2)
   ORDER BY first_pos LIMIT 1)) AS original),
t3 AS (SELECT original FROM t2 UNION ALL SELECT original FROM s_movie_id WHERE original IS NOT NULL),
s_genres AS (SELECT coalesce((SELECT original FROM exact WHERE field = 'genres'),
  (SELECT original FROM fuzzy WHERE field = 'genres' AND original NOT IN (SELECT original FROM t3)
   ORDER BY first_pos LIMIT 1)) AS original),
t4 AS (SELECT original FROM t3 UNION ALL SELECT original FROM s_genres WHERE original IS NOT NULL),
s_year AS (SELECT coalesce((SELECT original FROM exact WHERE field = 'year'),
  (SELECT original FROM fuzzy WHERE field = 'year' AND original NOT IN (SELECT original FROM t4)
   ORDER BY first_pos LIMIT 1)) AS original),
t5 AS (SELECT original FROM t4 UNION ALL SELECT original FROM s_year WHERE original IS NOT NULL),
s_votes AS (SELECT coalesce((SELECT original FROM exact WHERE field = 'votes'),
  (SELECT original FROM fuzzy WHERE field = 'votes' AND original NOT IN (SELECT original FROM t5)
   ORDER BY first_pos LIMIT 1)) AS original)
SELECT 'movie_id' AS field, original AS source_column FROM s_movie_id
UNION ALL SELECT 'title', original FROM s_title
UNION ALL SELECT 'rating', original FROM s_rating
UNION ALL SELECT 'genres', original FROM s_genres
UNION ALL SELECT 'year', original FROM s_year
UNION ALL SELECT 'votes', original FROM s_votes
