-- The funnel for every subset of campaign, device and country.
SELECT grouping(campaign_id, device_os, country)::INT AS rolled_up,
       campaign_id, device_os, country,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions,
       coalesce(sum(cost), 0) AS ad_cost, coalesce(sum(revenue), 0) AS ad_revenue,
       coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
       coalesce(conversions / nullif(clicks, 0), 0) AS cvr
FROM ad_events
GROUP BY CUBE (campaign_id, device_os, country)
HAVING count(*) > 0
