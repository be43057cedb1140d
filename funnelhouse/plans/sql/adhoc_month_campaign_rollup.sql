-- Spend and revenue by month and campaign, with subtotals.
-- uses: daily_campaign_kpi
SELECT CASE WHEN grouping(month_start) = 1 THEN 'total'
            WHEN grouping(campaign_id) = 1 THEN 'month' ELSE 'campaign' END AS grain,
       month_start, campaign_id,
       sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       sum(ad_cost) AS ad_cost, sum(ad_revenue) AS ad_revenue,
       sum(pay_amount_success) AS pay_amount_success,
       sum(ad_revenue) / nullif(sum(ad_cost), 0) AS roas
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start
      FROM daily_campaign_kpi WHERE event_date IS NOT NULL)
GROUP BY ROLLUP (month_start, campaign_id)
HAVING count(*) > 0
