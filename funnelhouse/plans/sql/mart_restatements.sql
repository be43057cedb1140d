-- The campaign days that the loads add, remove or change.
-- uses: _campaign_days, refresh_reloaded_days
SELECT event_date, campaign_id,
       CASE WHEN o.clicks IS NULL THEN 'added' WHEN n.clicks IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.impressions AS old_impressions, n.impressions AS new_impressions,
       o.ad_cost AS old_ad_cost, n.ad_cost AS new_ad_cost,
       o.ad_revenue AS old_ad_revenue, n.ad_revenue AS new_ad_revenue,
       o.pay_amount_success AS old_pay_amount_success,
       n.pay_amount_success AS new_pay_amount_success
FROM _campaign_days o
FULL JOIN (FROM refresh_reloaded_days WHERE event_date IS NOT NULL AND campaign_id IS NOT NULL) n
    USING (event_date, campaign_id)
WHERE o.impressions IS DISTINCT FROM n.impressions OR o.clicks <> n.clicks
   OR o.conversions <> n.conversions OR o.payments_total <> n.payments_total
   OR o.payments_success <> n.payments_success OR o.payments_failed <> n.payments_failed
   OR greatest(abs(o.ad_cost - n.ad_cost), abs(o.ad_revenue - n.ad_revenue),
               abs(o.pay_amount_success - n.pay_amount_success)) > 0.0000005
