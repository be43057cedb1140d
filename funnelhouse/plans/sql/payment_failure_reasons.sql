-- Failed payments by day, currency and reason.
-- uses: _dated_payments
SELECT day AS event_date, currency, count(*) AS payments_total,
       count(*) FILTER (status = 'failed') AS payments_failed,
       count(*) FILTER (status = 'failed' AND fail_reason = 'timeout') AS timeouts,
       count(*) FILTER (status = 'failed' AND fail_reason = 'insufficient_funds')
           AS insufficient_funds,
       count(*) FILTER (status = 'failed' AND fail_reason = '3ds_failed') AS failed_3ds,
       count(*) FILTER (status = 'failed' AND coalesce(fail_reason, '') = '') AS no_reason,
       payments_failed - timeouts - insufficient_funds - failed_3ds - no_reason AS other_reason,
       coalesce(sum(amount) FILTER (status = 'failed'), 0) AS failed_amount
FROM _dated_payments
WHERE day IS NOT NULL
GROUP BY day, currency
