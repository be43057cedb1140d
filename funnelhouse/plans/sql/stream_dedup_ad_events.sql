-- The distinct ad events, totalled per day and type.
SELECT event_date, event_type, count(*) AS row_count,
       coalesce(sum(cost), 0) AS ad_cost, coalesce(sum(revenue), 0) AS ad_revenue
FROM (SELECT DISTINCT * FROM ad_events)
GROUP BY event_date, event_type
