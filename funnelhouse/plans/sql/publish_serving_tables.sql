-- A description of the three serving relations.
-- uses: daily_campaign_kpi, upsert_insights
SELECT 'mart.daily_campaign_kpi' AS table_name,
       'event_date,campaign_id,impressions,clicks,conversions,ctr,cvr,ad_cost,ad_revenue,'
       || 'payments_total,payments_success,payments_failed,payment_success_rate,pay_amount_success'
           AS column_names,
       count(*) AS row_count, count(DISTINCT event_date) AS day_count,
       min(event_date)::VARCHAR AS first_day, max(event_date)::VARCHAR AS last_day
FROM daily_campaign_kpi
UNION ALL
SELECT unnest(['mart_daily_insight', 'mart_daily_insight_latest']),
       'event_date,headline,risk_level,summary_md,created_at',
       count(*), count(DISTINCT event_date), min(event_date), max(event_date)
FROM upsert_insights
