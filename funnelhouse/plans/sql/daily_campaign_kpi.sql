-- The funnel, spend, revenue and payment outcomes per day and campaign.
-- uses: _dated_ads, _dated_payments
SELECT day AS event_date,
       campaign_id,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions,
       coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
       coalesce(conversions / nullif(clicks, 0), 0) AS cvr,
       coalesce(sum(cost), 0) AS ad_cost,
       coalesce(sum(revenue), 0) AS ad_revenue,
       count(*) FILTER (side = 'payment') AS payments_total,
       count(*) FILTER (status = 'success') AS payments_success,
       count(*) FILTER (status = 'failed') AS payments_failed,
       coalesce(payments_success / nullif(payments_total, 0), 0) AS payment_success_rate,
       coalesce(sum(amount) FILTER (status = 'success'), 0) AS pay_amount_success
FROM (SELECT *, 'ad' AS side FROM _dated_ads
      UNION ALL BY NAME
      SELECT *, 'payment' AS side FROM _dated_payments)
GROUP BY day, campaign_id, CASE WHEN day IS NULL OR campaign_id IS NULL THEN side END
