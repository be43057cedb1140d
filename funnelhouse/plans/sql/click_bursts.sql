-- The users and ads with five or more clicks within a minute.
WITH distinct_clicks AS (
    SELECT DISTINCT * FROM ad_events
    WHERE event_type = 'click' AND user_id IS NOT NULL AND ad_id IS NOT NULL
      AND event_ts IS NOT NULL
), judged AS (
    SELECT *, (SELECT count(*) >= 5 FROM distinct_clicks
               WHERE user_id = c.user_id AND ad_id = c.ad_id
                 AND event_ts BETWEEN c.event_ts - INTERVAL 60 SECOND AND c.event_ts) AS flagged
    FROM distinct_clicks c
)
SELECT user_id, ad_id, count(*) AS clicks, count(*) FILTER (flagged) AS flagged_clicks,
       coalesce(sum(cost) FILTER (flagged), 0) AS flagged_cost,
       min(event_ts) FILTER (flagged) AS first_flagged
FROM judged
GROUP BY user_id, ad_id
HAVING bool_or(flagged)
