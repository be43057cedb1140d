-- The rows of both raw tables after all loads, with the run that supplied them.
-- uses: _dated_ads, _dated_payments, _applied_runs, _run_files, _delivered
SELECT * FROM (SELECT *, 'ad_events' AS feed FROM _dated_ads
               UNION ALL BY NAME
               SELECT *, 'payment_events' AS feed FROM _dated_payments)
ANTI JOIN _applied_runs ON event_date = run_date::VARCHAR
UNION ALL BY NAME
SELECT _delivered.*, run_date AS day, run_id
FROM _applied_runs JOIN _run_files USING (run_id) JOIN _delivered USING (file_id)
