WITH w AS ({words(corpus_lines, value)})
SELECT word, COUNT(*) AS word_count FROM w GROUP BY word
