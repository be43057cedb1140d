-- The files that bear the name their run expects.
-- uses: _headers
SELECT run_id, file_id, complete, starts_with(file_name, 'ad_') AS is_ad
FROM load_runs JOIN _headers USING (run_id)
WHERE file_name IN (strftime(run_date, 'ad_events_%Y%m%d.csv'),
                    strftime(run_date, 'payment_events_%Y%m%d.csv'))
