-- Each user's visits, which end after thirty quiet minutes.
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                         + INTERVAL 1800 SECOND AS opens
    FROM ad_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions, coalesce(sum(cost), 0) AS ad_cost
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
      FROM marked)
GROUP BY user_id, visit
