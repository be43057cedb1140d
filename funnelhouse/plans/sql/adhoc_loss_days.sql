-- The campaign days that cost more than they earned.
-- uses: _campaign_days
SELECT event_date, campaign_id, clicks, conversions, ad_cost, ad_revenue,
       ad_cost - ad_revenue AS loss,
       if(clicks = 0, 'no_clicks', if(conversions = 0, 'no_conversions', 'low_value')) AS cause
FROM _campaign_days
WHERE ad_cost > ad_revenue
