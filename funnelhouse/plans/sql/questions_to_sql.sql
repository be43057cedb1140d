-- The latest logged SQL for each model and distinct question.
WITH asked AS (
    SELECT * REPLACE (regexp_replace(question, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                      AS question)
    FROM ask_log
)
SELECT model, question, count(*) OVER (PARTITION BY model, question) AS requests,
       regexp_replace(replace(replace(coalesce(response, ''), '```sql', ''), '```', ''),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS sql_text
FROM asked
WHERE question <> ''
QUALIFY row_number() OVER (PARTITION BY model, question ORDER BY asked_at, request_id) = requests
