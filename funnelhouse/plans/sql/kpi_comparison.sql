-- Each day beside the day before and the mean of the week before.
-- uses: daily_totals
SELECT t.event_date, t.ad_revenue, t.ad_cost, t.payments_failed, t.payment_success_rate,
       t.clicks, t.conversions,
       p.ad_revenue AS prev_ad_revenue, p.ad_cost AS prev_ad_cost,
       p.payments_failed AS prev_payments_failed,
       p.payment_success_rate AS prev_payment_success_rate,
       p.clicks AS prev_clicks, p.conversions AS prev_conversions,
       avg(w.ad_revenue) AS week_ad_revenue, avg(w.ad_cost) AS week_ad_cost,
       avg(w.payments_failed) AS week_payments_failed,
       avg(w.payment_success_rate) AS week_payment_success_rate,
       avg(w.clicks) AS week_clicks, avg(w.conversions) AS week_conversions,
       count(w.event_date)::INT AS week_days,
       concat(t.event_date - 7, '~', t.event_date - 1) AS week_range
FROM daily_totals t
LEFT JOIN daily_totals p ON p.event_date = t.event_date - 1
LEFT JOIN daily_totals w ON w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1
GROUP BY ALL
