-- Each requested load with its line counts and its verdict.
-- uses: _run_files, _delivered
SELECT run_id, run_date,
       CASE WHEN bool_or(is_ad) THEN count(line_id) FILTER (is_ad) END AS ad_lines,
       CASE WHEN bool_or(NOT is_ad) THEN count(line_id) FILTER (NOT is_ad) END AS payment_lines,
       count(problem) AS bad_lines,
       count(line_id) FILTER (problem IS NULL AND event_date IS DISTINCT FROM run_date::VARCHAR)
           AS stray_lines,
       CASE WHEN ad_lines IS NULL OR payment_lines IS NULL THEN 'missing_file'
            WHEN NOT bool_and(complete) THEN 'missing_column'
            WHEN bad_lines > 0 THEN 'bad_line'
            WHEN stray_lines > 0 THEN 'stray_date'
            ELSE 'ok' END AS verdict
FROM load_runs LEFT JOIN _run_files USING (run_id) LEFT JOIN _delivered USING (file_id)
GROUP BY run_id, run_date
