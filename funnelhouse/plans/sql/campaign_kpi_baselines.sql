-- Each campaign day beside the campaign's previous day and week.
-- uses: _campaign_days
SELECT t.event_date, t.campaign_id, t.ad_revenue, t.ad_cost, t.payments_failed,
       p.ad_revenue AS prev_ad_revenue, p.ad_cost AS prev_ad_cost,
       p.payments_failed AS prev_payments_failed,
       count(w.event_date)::INT AS week_days, avg(w.ad_revenue) AS week_ad_revenue,
       avg(w.ad_cost) AS week_ad_cost, avg(w.payments_failed) AS week_payments_failed
FROM _campaign_days t
LEFT JOIN _campaign_days p ON p.campaign_id = t.campaign_id AND p.event_date = t.event_date - 1
LEFT JOIN _campaign_days w ON w.campaign_id = t.campaign_id
                          AND w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1
GROUP BY ALL
