-- The rows and money that exact copies add, per feed and day.
WITH numbered AS (
    SELECT 'ad_events' AS feed, event_date, cost AS money,
           row_number() OVER (PARTITION BY event_date, event_ts, event_type, campaign_id, ad_id,
                                           user_id, device_os, country, cost, revenue) AS nth
    FROM ad_events
    UNION ALL
    SELECT 'payment_events', event_date, CASE WHEN status = 'success' THEN amount END,
           row_number() OVER (PARTITION BY event_date, event_ts, order_id, user_id, campaign_id,
                                           amount, currency, status, fail_reason)
    FROM payment_events
)
SELECT feed, event_date,
       count(*) AS row_count,
       count(*) FILTER (nth = 2) AS repeated_sets,
       count(*) FILTER (nth > 1) AS surplus_rows,
       coalesce(sum(money) FILTER (nth > 1), 0) AS surplus_money
FROM numbered
GROUP BY feed, event_date
