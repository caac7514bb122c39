SELECT CAST(ordinal_position AS INTEGER) AS position,
       column_name,
       CASE data_type
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
         WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int'
         WHEN 'DOUBLE' THEN 'double'
         ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns
WHERE table_name = 'movie_listings'
