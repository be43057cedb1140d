-- Accepted statements grouped by their text without literals.
-- uses: sql_policy_audit
SELECT regexp_replace(regexp_replace(normalized, $$'([^']|'')*'$$, '?', 'g'),
                      '\b[0-9]+\b', '?', 'g') AS shape,
       count(*) AS requests, count(DISTINCT normalized) AS variants,
       count(DISTINCT model) AS models, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM sql_policy_audit JOIN sql_extract_statement USING (request_id) JOIN ask_log USING (request_id)
WHERE accepted
GROUP BY shape
