-- The number of raw rows that break each rule, per feed and day.
-- uses: _dated_ads, _dated_payments
WITH checked AS (
    SELECT 'ad_events' AS feed, event_date,
           day IS NULL AS bad_date, event_ts IS NULL AS no_time,
           coalesce(campaign_id, '') = '' AS no_campaign,
           cost < 0 OR revenue < 0 AS negative_money,
           coalesce(event_type, '') NOT IN ('impression', 'click', 'conversion') AS unknown_type,
           revenue > 0 AND coalesce(event_type, '') <> 'conversion' AS stray_revenue
    FROM _dated_ads
    UNION ALL BY NAME
    SELECT 'payment_events' AS feed, event_date,
           day IS NULL AS bad_date, event_ts IS NULL AS no_time,
           coalesce(campaign_id, '') = '' AS no_campaign,
           amount < 0 AS negative_money,
           coalesce(status, '') NOT IN ('success', 'failed') AS unknown_status,
           fail_reason <> '' AND coalesce(status, '') <> 'failed' AS stray_reason
    FROM _dated_payments
)
SELECT feed, event_date, rule_name, count(*) AS violations
FROM checked UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (feed, event_date))))
WHERE broken
GROUP BY ALL
