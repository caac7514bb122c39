WITH clean AS ({clean_standard}), tags AS ({tags_clean}),
g AS (SELECT genre, COUNT(*) AS n FROM tags GROUP BY genre)
SELECT 'cleaned_parquet' AS output_name, (SELECT COUNT(*) FROM clean) AS row_count
UNION ALL SELECT 'q1_genre_summary', (SELECT COUNT(*) FROM g)
UNION ALL SELECT 'q2_top_movies', (SELECT least(10, COUNT(*)) FROM clean)
UNION ALL SELECT 'q3_year_trend', (SELECT COUNT(DISTINCT year) FROM clean WHERE year >= 1900)
UNION ALL SELECT 'q4_genre_top3_with_stats', (SELECT CAST(SUM(least(3, n)) AS BIGINT) FROM g)
