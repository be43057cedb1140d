-- Each campaign's three best-converting ads.
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id
                           ORDER BY conversions DESC, clicks DESC, impressions, ad_id))::INT
           AS place,
       * EXCLUDE (campaign_id),
       ad_cost / nullif(sum(ad_cost) OVER (PARTITION BY campaign_id), 0) AS cost_share
FROM (SELECT campaign_id, ad_id,
             count(*) FILTER (event_type = 'impression') AS impressions,
             count(*) FILTER (event_type = 'click') AS clicks,
             count(*) FILTER (event_type = 'conversion') AS conversions,
             coalesce(sum(cost), 0) AS ad_cost
      FROM ad_events
      WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 3
