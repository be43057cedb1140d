-- Normalized statements with a line feed in front of each word, which stands in for a look-behind.
-- uses: sql_extract_statement
SELECT *, regexp_replace(normalized, '([\pL\pN_]+)', chr(10) || '\1', 'g') AS marked
FROM sql_extract_statement
WHERE normalized IS NOT NULL
