-- Rows and money by the days between happening and being booked.
-- uses: _dated_ads, _dated_payments
WITH lags AS (
    SELECT feed, (day - event_ts::DATE)::INT AS lag_days, count(*) AS row_count,
           coalesce(sum(money), 0) AS money
    FROM (SELECT 'ad_events' AS feed, day, event_ts, cost AS money FROM _dated_ads
          UNION ALL
          SELECT 'payment_events', day, event_ts, amount FROM _dated_payments)
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(row_count) FROM lags WHERE feed = l.feed AND lag_days <= l.lag_days)
       / (SELECT sum(row_count) FROM lags WHERE feed = l.feed AND lag_days IS NOT NULL)
           AS cumulative_share
FROM lags l
