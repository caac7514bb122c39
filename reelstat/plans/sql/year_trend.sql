WITH standard AS ({standard_listings}), clean AS ({clean_standard})
SELECT year, COUNT(*) AS movie_count, {mean3(rating)} AS avg_rating,
       {round3(quantile_disc(rating, 0.5))} AS median_rating
FROM clean WHERE year >= 1900 GROUP BY year ORDER BY year
