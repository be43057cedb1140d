-- Per week, the distinct campaigns at each stage of the funnel.
-- uses: _campaign_days
SELECT date_trunc('week', event_date)::DATE AS week_start,
       count(DISTINCT event_date) AS day_count,
       count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT campaign_id) FILTER (impressions > 0) AS shown,
       count(DISTINCT campaign_id) FILTER (clicks > 0) AS clicked,
       count(DISTINCT campaign_id) FILTER (conversions > 0) AS converted,
       count(DISTINCT campaign_id) FILTER (payments_success > 0) AS paid
FROM _campaign_days
GROUP BY ALL
