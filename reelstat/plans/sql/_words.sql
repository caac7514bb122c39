SELECT {keep} word FROM (
  SELECT {keep} unnest(regexp_split_to_array({text},
    '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM {table} WHERE {text} IS NOT NULL
) WHERE word <> ''
