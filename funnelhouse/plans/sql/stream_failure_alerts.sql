-- The one-hour periods in which a campaign's payments were failing.
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(shift) AS period_start, campaign_id,
       count(*) AS payments_total, count(*) FILTER (status = 'failed') AS payments_failed,
       count(*) FILTER (status = 'failed' AND fail_reason = 'timeout') AS timeouts,
       payments_failed / payments_total AS fail_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM payment_events)
WHERE event_ts IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY period_start, campaign_id
HAVING payments_failed >= 3 AND 4 * payments_failed >= payments_total
