-- Each non-empty landing line with its problem and, if it has none, its `fields`.
-- uses: _headers
WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_quoted,
           [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1)] AS cells,
           cells[list_position(names, 'event_ts')] AS time_text,
           [cells[list_position(names, name)]
            FOR name IN if(starts_with(file_name, 'ad_'), ['cost', 'revenue'], ['amount'])] AS money
    FROM landing_lines JOIN _headers USING (file_id)
    WHERE line_text <> ''
)
SELECT line_id, file_id, file_name, names,
       CASE WHEN NOT complete THEN 'missing_column'
            WHEN NOT well_quoted OR len(cells) <> len(names) THEN 'bad_shape'
            WHEN NOT regexp_full_match(
                     time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
                 OR (time_text IS NOT NULL AND TRY_CAST(time_text AS TIMESTAMP) IS NULL)
                 OR false IN [regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                              FOR text IN money]
            THEN 'bad_value' END AS problem,
       CASE WHEN problem IS NULL THEN cells END AS fields
FROM split
