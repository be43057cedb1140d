-- The single statement in each response.
WITH bodies AS (
    SELECT request_id,
           coalesce(regexp_matches(response, '(?s)```[sS][qQ][lL].*```'), false) AS fenced,
           CASE WHEN fenced
                THEN split_part(regexp_extract(response, '(?s)```[sS][qQ][lL](.*)', 1), '```', 1)
                WHEN regexp_matches(response, '[^\t-\r\x85\pZ]') THEN replace(response, '```', '')
           END AS body
    FROM ask_log
)
SELECT request_id, fenced,
       regexp_extract(body, '(?s)^[\t-\r\x85\pZ]*(.*?)[\t-\r\x85\pZ]*;?[\t-\r\x85\pZ]*$', 1)
           AS statement,
       lower(regexp_replace(statement, '[\t-\r\x85\pZ]+', ' ', 'g')) AS normalized,
       CASE WHEN body IS NULL THEN 'empty' WHEN statement LIKE '%;%' THEN 'multi_statement' END
           AS problem
FROM bodies
