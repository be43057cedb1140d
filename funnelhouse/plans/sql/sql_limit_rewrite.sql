-- Each single statement with its row limit in order.
-- uses: sql_extract_statement
SELECT request_id,
       CASE WHEN normalized NOT LIKE '% limit %' THEN 'added'
            WHEN TRY_CAST(regexp_extract(normalized, '(^|[^\pL\pN_])limit ([0-9]+)', 2) AS DOUBLE)
                 > 5000 THEN 'capped'
            ELSE 'kept' END AS limit_action,
       CASE limit_action
            WHEN 'added' THEN statement || ' LIMIT 1000'
            WHEN 'capped' THEN regexp_replace(
                statement, '(?i)(^|[^\pL\pN_])limit[\t-\r\x85\pZ]+[0-9]+', '\1LIMIT 5000', 'g')
            ELSE statement END AS limited_sql
FROM sql_extract_statement
WHERE problem IS NULL
