WITH w AS ({words_by_file(corpus_lines, value)}),
c AS (SELECT file_name, word, COUNT(*) AS word_count FROM w GROUP BY file_name, word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY word_count DESC, word ASC) AS INTEGER) AS rank FROM c)
SELECT file_name, rank, word, word_count FROM r WHERE rank <= 3 ORDER BY file_name, rank
