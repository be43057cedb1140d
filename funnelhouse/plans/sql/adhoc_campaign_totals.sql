-- The lifetime results of campaigns with at least seven days of data.
-- uses: _campaign_days
SELECT campaign_id, count(*) AS day_count,
       min(event_date) AS first_day, max(event_date) AS last_day,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions, sum(ad_cost) AS ad_cost,
       sum(ad_revenue) AS ad_revenue, sum(pay_amount_success) AS pay_amount_success,
       avg(ctr) AS mean_ctr, coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS overall_ctr,
       max(ad_revenue) AS best_day_revenue
FROM _campaign_days
GROUP BY campaign_id
HAVING count(*) >= 7
