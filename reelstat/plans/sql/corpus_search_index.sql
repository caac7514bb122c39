WITH w AS (
  SELECT file_name, line_no, unnest(regexp_split_to_array(value,
    '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM corpus_lines),
held AS (SELECT word, file_name, COUNT(*) AS occurrences, MIN(line_no) AS first_line_no FROM w WHERE word <> '' GROUP BY word, file_name),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY word) AS file_count FROM held)
SELECT *, occurrences * ln((SELECT COUNT(DISTINCT file_name) FROM corpus_lines) / file_count) AS weight FROM counted
