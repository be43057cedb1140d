-- The keywords that matter in each statement.
-- uses: sql_extract_statement
SELECT request_id, normalized LIKE 'select %' AS is_select, 'join' IN words AS has_join,
       coalesce(array_to_string(list_sort(list_intersect(words, [
           'insert', 'update', 'delete', 'merge', 'drop', 'create', 'alter', 'truncate', 'grant',
           'revoke', 'copy', 'export', 'import', 'attach', 'detach', 'pragma', 'call', 'execute'
       ])), ','), '') AS blocked_words
FROM (SELECT *, regexp_extract_all(normalized, '[\pL\pN_]+') AS words FROM sql_extract_statement)
WHERE normalized IS NOT NULL
