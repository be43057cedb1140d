-- The last accepted run of each date.
-- uses: validate_load_runs
SELECT * FROM load_runs
WHERE run_id IN (SELECT run_id FROM validate_load_runs WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY requested_at DESC, run_id DESC) = 1
