-- Per campaign, the conversions and payments with and without a counterpart.
WITH c AS (
    FROM ad_events WHERE event_type = 'conversion' AND user_id IS NOT NULL
                     AND campaign_id IS NOT NULL AND event_ts IS NOT NULL
), p AS (
    FROM payment_events WHERE status = 'success' AND user_id IS NOT NULL
                          AND campaign_id IS NOT NULL AND event_ts IS NOT NULL
), sides AS (
    SELECT campaign_id, false AS paid, revenue AS money,
           EXISTS (FROM p WHERE p.user_id = c.user_id AND p.campaign_id = c.campaign_id
                     AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 1 HOUR) AS found
    FROM c
    UNION ALL
    SELECT campaign_id, true, amount,
           EXISTS (FROM c WHERE p.user_id = c.user_id AND p.campaign_id = c.campaign_id
                     AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 1 HOUR)
    FROM p
)
SELECT campaign_id,
       count(*) FILTER (NOT paid) AS conversions,
       count(*) FILTER (NOT paid AND found) AS matched_conversions,
       coalesce(sum(money) FILTER (NOT paid AND NOT found), 0) AS unmatched_revenue,
       count(*) FILTER (paid) AS payments,
       count(*) FILTER (paid AND found) AS matched_payments,
       coalesce(sum(money) FILTER (paid AND NOT found), 0) AS unmatched_amount
FROM sides
GROUP BY campaign_id
