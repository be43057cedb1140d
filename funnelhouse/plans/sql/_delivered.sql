-- The lines of both feeds in one table.
-- uses: read_ad_event_files, read_payment_event_files
SELECT *, 'ad_events' AS feed FROM read_ad_event_files
UNION ALL BY NAME
SELECT *, 'payment_events' AS feed FROM read_payment_event_files
