-- Each distinct conversion with the latest click on its ad in the day before.
SELECT c.user_id, c.ad_id, c.event_ts AS conversion_ts, max(k.event_ts) AS click_ts,
       (epoch_us(c.event_ts) - epoch_us(max(k.event_ts))) // 1000000 AS delay_seconds
FROM ad_events c
LEFT JOIN (FROM ad_events WHERE event_type = 'click') k
    ON k.user_id = c.user_id AND k.ad_id = c.ad_id
   AND k.event_ts BETWEEN c.event_ts - INTERVAL 24 HOUR AND c.event_ts
WHERE c.event_type = 'conversion' AND c.user_id IS NOT NULL AND c.ad_id IS NOT NULL
  AND c.event_ts IS NOT NULL
GROUP BY c.user_id, c.ad_id, c.event_ts
