-- Per campaign, the users who saw it, then clicked, then converted.
WITH seen AS (
    SELECT user_id, campaign_id, min(event_ts) AS seen_at
    FROM ad_events
    WHERE event_type = 'impression' AND user_id IS NOT NULL AND campaign_id IS NOT NULL
      AND event_ts IS NOT NULL
    GROUP BY ALL
), clicked AS (
    SELECT *, (SELECT min(event_ts) FROM ad_events
               WHERE user_id = s.user_id AND campaign_id = s.campaign_id
                 AND event_type = 'click' AND event_ts >= seen_at) AS clicked_at
    FROM seen s
), converted AS (
    SELECT *, (SELECT min(event_ts) FROM ad_events
               WHERE user_id = c.user_id AND campaign_id = c.campaign_id
                 AND event_type = 'conversion' AND event_ts >= clicked_at) AS converted_at
    FROM clicked c
)
SELECT campaign_id, count(*) AS saw, count(clicked_at) AS clicked, count(converted_at) AS converted,
       avg(epoch_us(converted_at) - epoch_us(seen_at)) / 1e6 AS mean_seconds_to_convert
FROM converted
GROUP BY campaign_id
