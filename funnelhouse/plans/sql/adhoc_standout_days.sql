-- The days on which a paying campaign drew over twice its mean clicks.
-- uses: _campaign_days
SELECT event_date, campaign_id, clicks, mean_clicks,
       EXISTS (FROM _campaign_days n
               WHERE n.campaign_id = t.campaign_id AND n.event_date = t.event_date + 1
                 AND n.payments_failed > 0) AS failed_next_day
FROM _campaign_days t
JOIN (SELECT campaign_id, avg(clicks) AS mean_clicks FROM _campaign_days
      GROUP BY campaign_id HAVING sum(payments_success) > 0) USING (campaign_id)
WHERE clicks > 2 * mean_clicks
