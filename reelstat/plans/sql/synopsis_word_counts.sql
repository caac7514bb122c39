WITH w AS ({words(movie_listings, synopsis)})
SELECT word, COUNT(*) AS word_count FROM w GROUP BY word
