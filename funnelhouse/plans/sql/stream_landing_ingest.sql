-- The loaded and quarantined lines of each file.
-- uses: _delivered
SELECT file_id, file_name, count(*) - count(problem) AS loaded_rows,
       count(problem) AS quarantined_rows, coalesce(sum(cost), sum(amount), 0) AS money,
       max(event_ts) AS last_ts
FROM _delivered JOIN landing_files USING (file_id)
GROUP BY file_id, file_name
