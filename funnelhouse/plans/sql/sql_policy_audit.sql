-- The policy's verdict on each response.
-- uses: sql_keyword_screen, sql_table_access, sql_unknown_tokens, sql_limit_rewrite
WITH judged AS (
    SELECT *,
           coalesce(problem, CASE WHEN NOT is_select THEN 'not_select'
                                  WHEN has_join THEN 'join'
                                  WHEN blocked_words <> '' THEN 'blocked_keyword'
                                  WHEN first_table IS NULL THEN 'missing_from'
                                  WHEN NOT first_allowed THEN 'table_not_allowed'
                                  WHEN rejected THEN 'unknown_tokens' END) AS reason
    FROM sql_extract_statement
    LEFT JOIN sql_keyword_screen USING (request_id)
    LEFT JOIN sql_table_access USING (request_id)
    LEFT JOIN sql_unknown_tokens USING (request_id)
    LEFT JOIN sql_limit_rewrite USING (request_id)
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN accepted THEN first_table END AS table_name,
       CASE WHEN accepted THEN limited_sql END AS safe_sql
FROM judged
