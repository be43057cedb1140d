-- Successful payments by the campaign that their user last clicked.
WITH credited AS (
    SELECT p.campaign_id AS tag, amount,
           (SELECT a.campaign_id FROM ad_events a
            WHERE a.event_type = 'click' AND a.campaign_id IS NOT NULL AND a.user_id = p.user_id
              AND a.event_ts BETWEEN p.event_ts - INTERVAL 168 HOUR AND p.event_ts
            ORDER BY a.event_ts DESC, a.campaign_id LIMIT 1) AS clicked
    FROM payment_events p
    WHERE status = 'success'
)
SELECT clicked AS campaign_id, count(*) AS payments, coalesce(sum(amount), 0) AS amount,
       count(*) FILTER (tag = clicked) AS same_tag
FROM credited
GROUP BY clicked
