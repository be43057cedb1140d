-- The ad events with the revenue of one campaign's conversions collapsed for a day.
SELECT * REPLACE (
    if(campaign_id = 'C007' AND event_date = '2026-02-25' AND event_type = 'conversion',
       revenue * 0.15, revenue) AS revenue)
FROM ad_events
