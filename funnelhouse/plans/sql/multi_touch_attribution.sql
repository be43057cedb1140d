-- Conversions and revenue shared equally among the touches of the week before.
WITH shares AS (
    SELECT t.campaign_id, coalesce(c.revenue, 0) AS revenue,
           count(*) OVER (PARTITION BY c.conversion) AS sharers
    FROM (SELECT *, row_number() OVER () AS conversion
          FROM ad_events WHERE event_type = 'conversion') c
    LEFT JOIN (FROM ad_events
               WHERE event_type IN ('impression', 'click') AND campaign_id IS NOT NULL) t
        ON t.user_id = c.user_id
       AND t.event_ts BETWEEN c.event_ts - INTERVAL 168 HOUR AND c.event_ts
)
SELECT campaign_id, sum(1 / sharers) AS credited_conversions,
       sum(revenue / sharers) AS credited_revenue
FROM shares
GROUP BY campaign_id
