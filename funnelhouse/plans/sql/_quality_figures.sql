-- The figures of each day that is due a quality report.
-- uses: daily_campaign_kpi
SELECT report_date,
       (SELECT count(*) FROM ad_events WHERE event_date = report_date::VARCHAR) AS ad_rows,
       (SELECT count(*) FROM payment_events WHERE event_date = report_date::VARCHAR)
           AS payment_rows,
       coalesce(sum(key_rows), 0)::BIGINT AS mart_rows,
       count(*) FILTER (key_rows > 1) AS duplicate_keys,
       if(sum(payments) = 0, 0, sum(failed) / sum(payments)) AS fail_rate
FROM report_days
LEFT JOIN (SELECT event_date, count(*) AS key_rows, sum(payments_total) AS payments,
                  sum(payments_failed) AS failed
           FROM daily_campaign_kpi GROUP BY event_date, campaign_id) ON event_date = report_date
GROUP BY report_date
