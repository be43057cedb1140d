-- Each day's volume and mix of values against the pooled week before it.
-- uses: _dated_ads, _dated_payments
WITH watched AS (
    SELECT 'ad_events' AS feed,
           unnest(['event_type', 'campaign_id', 'ad_id', 'device_os', 'country', 'hour']) AS field,
           unnest(range(1, 7)) AS place
    UNION ALL
    SELECT 'payment_events', unnest(['campaign_id', 'currency', 'status', 'fail_reason', 'hour']),
           unnest(range(1, 6))
), events AS (
    SELECT 'ad_events' AS feed, day,
           [event_type, campaign_id, ad_id, device_os, country, hour(event_ts)::VARCHAR] AS cells
    FROM _dated_ads
    UNION ALL
    SELECT 'payment_events', day,
           [campaign_id, currency, status, fail_reason, hour(event_ts)::VARCHAR]
    FROM _dated_payments
), seen AS (
    SELECT report_date, feed, field, cells[place] AS value, day, day = report_date AS is_today
    FROM events JOIN watched USING (feed) JOIN report_days ON report_date - day BETWEEN 0 AND 7
), totals AS (
    SELECT report_date, feed, field, count(*) FILTER (is_today) AS today,
           count(*) FILTER (NOT is_today) AS base,
           count(DISTINCT day) FILTER (NOT is_today) AS base_days
    FROM seen GROUP BY ALL
), mixes AS (
    SELECT report_date, feed, field, sum(abs(on_day / today - earlier / base)) / 2 AS drift,
           count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (on_day = 0) AS lost_values
    FROM (SELECT report_date, feed, field, value, count(*) FILTER (is_today) AS on_day,
                 count(*) FILTER (NOT is_today) AS earlier
          FROM seen GROUP BY ALL)
    JOIN totals USING (report_date, feed, field)
    WHERE today > 0 AND base > 0
    GROUP BY ALL
)
SELECT report_date, feed, field, coalesce(today, 0) AS row_count,
       today / (base / nullif(base_days, 0)) AS volume_ratio, drift, new_values, lost_values
FROM (FROM report_days, watched)
LEFT JOIN totals USING (report_date, feed, field)
LEFT JOIN mixes USING (report_date, feed, field)
