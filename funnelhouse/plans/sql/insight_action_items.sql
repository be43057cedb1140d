-- The action lines of all write-ups.
-- uses: _write_ups
WITH numbered AS (
    SELECT response_id, event_date, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
    FROM _write_ups
), actions AS (
    SELECT *, regexp_extract(line, '^(-) *\[Owner:([^|\]]*)\| *DUE:([^\]]*)\](.*)',
                             ['hyphen', 'owner', 'due', 'task']) AS found,
           [nullif(regexp_replace(part, '^[\t\p{Zs}]+|[\t\p{Zs}]+$', '', 'g'), '')
            FOR part IN [found['owner'], found['due'], found['task']]] AS parts
    FROM numbered
)
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY n))::INT AS item_no,
       event_date, parts[1] AS owner, parts[2] AS due_text,
       CASE WHEN parts[2] SIMILAR TO '\d{4}-\d\d-\d\d' THEN TRY_CAST(parts[2] AS DATE) END
           AS due_date,
       parts[3] AS task
FROM actions
WHERE found['hyphen'] = '-'
