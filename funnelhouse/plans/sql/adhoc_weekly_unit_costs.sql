-- Weekly CPM, CPC and CPA per campaign, whatever its spelling.
-- uses: daily_campaign_kpi
SELECT strftime(event_date, '%G-W%V') AS iso_week,
       coalesce(nullif(upper(trim(campaign_id, ' ')), ''), '(none)') AS campaign,
       sum(ad_cost) AS ad_cost,
       1000 * sum(ad_cost) / nullif(sum(impressions), 0) AS cpm,
       sum(ad_cost) / nullif(sum(clicks), 0) AS cpc,
       sum(ad_cost) / nullif(sum(conversions), 0) AS cpa
FROM daily_campaign_kpi
WHERE event_date IS NOT NULL
GROUP BY ALL
