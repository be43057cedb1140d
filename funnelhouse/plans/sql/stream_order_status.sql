-- The state of every order.
SELECT order_id, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failed_attempts,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       last(status ORDER BY event_ts, status) AS last_status,
       min(event_ts) FILTER (status = 'success') AS paid_at,
       count(*) FILTER (status = 'success') > 1 AS paid_twice
FROM (SELECT DISTINCT order_id, event_ts, status FROM payment_events)
WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND status IS NOT NULL
GROUP BY order_id
