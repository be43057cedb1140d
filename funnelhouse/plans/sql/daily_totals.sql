-- The mart per day.
-- uses: daily_campaign_kpi
SELECT event_date, count(*) AS mart_rows,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions, avg(ctr) AS ctr, avg(cvr) AS cvr,
       sum(ad_cost) AS ad_cost, sum(ad_revenue) AS ad_revenue,
       sum(payments_total)::BIGINT AS payments_total,
       sum(payments_success)::BIGINT AS payments_success,
       sum(payments_failed)::BIGINT AS payments_failed,
       avg(payment_success_rate) AS payment_success_rate,
       sum(pay_amount_success) AS pay_amount_success
FROM daily_campaign_kpi
WHERE event_date IS NOT NULL
GROUP BY event_date
