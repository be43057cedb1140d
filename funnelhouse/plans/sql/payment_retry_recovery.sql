-- How often and how fast failed orders are paid after all.
WITH first_failures AS (
    SELECT order_id, event_ts, coalesce(nullif(fail_reason, ''), '(none)') AS first_reason
    FROM payment_events
    WHERE status = 'failed' AND order_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, first_reason) = 1
), waits AS (
    SELECT first_reason,
           (SELECT epoch_us(min(p.event_ts)) - epoch_us(f.event_ts) FROM payment_events p
            WHERE p.order_id = f.order_id AND p.status = 'success' AND p.event_ts >= f.event_ts)
           / 1e6 AS wait
    FROM first_failures f
)
SELECT first_reason, count(*) AS failed_orders, count(wait) AS recovered_orders,
       count(wait) / count(*) AS recovery_rate, median(wait) AS median_wait
FROM waits
GROUP BY first_reason
