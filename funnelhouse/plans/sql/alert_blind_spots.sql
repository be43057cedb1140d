-- Per campaign, the days on which the standard incident would raise an alert or go unnoticed.
-- uses: revenue_drop_alerts, payment_failure_spikes, _dated_ads
WITH trials AS (
    SELECT 'revenue_drop' AS kind, campaign_id, alert,
           base_conversions >= 3 AND base_value > 0
               AND left_over / conversions < 0.3 * base_value AS noticed
    FROM revenue_drop_alerts
    JOIN (SELECT day AS event_date, campaign_id,
                 coalesce(sum(if(event_type = 'conversion', 0.15 * revenue, revenue)), 0) left_over
          FROM _dated_ads GROUP BY ALL) USING (event_date, campaign_id)
    UNION ALL
    SELECT 'failure_spike', campaign_id, alert,
           failed >= 3 AND base_total > 0
               AND failed * base_total >= 3 * base_failed * payments_total
    FROM (SELECT *, greatest(payments_failed, (payments_total + 3) // 4) AS failed
          FROM payment_failure_spikes)
)
SELECT kind, campaign_id, count(*) AS days_tested, count(*) FILTER (alert) AS days_alerting,
       count(*) FILTER (NOT alert AND noticed) AS days_caught,
       count(*) FILTER (NOT alert AND NOT noticed) AS days_missed,
       days_caught / nullif(days_caught + days_missed, 0) AS catch_rate
FROM trials
GROUP BY kind, campaign_id
