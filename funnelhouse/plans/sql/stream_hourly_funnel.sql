-- Each campaign's funnel per clock hour.
SELECT date_trunc('hour', event_ts) AS hour_start, campaign_id,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions,
       coalesce(sum(cost), 0) AS ad_cost, coalesce(sum(revenue), 0) AS ad_revenue,
       coalesce(clicks / nullif(impressions, 0), 0) AS ctr
FROM ad_events
WHERE event_ts IS NOT NULL
GROUP BY hour_start, campaign_id
