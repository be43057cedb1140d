-- The second hundred campaign days in order of failed payments.
-- uses: _campaign_days
SELECT row_number() OVER (ORDER BY payments_failed DESC, payments_total DESC, event_date DESC,
                                   campaign_id) AS place,
       event_date, campaign_id, payments_failed, payments_total, payment_success_rate
FROM _campaign_days
QUALIFY place BETWEEN 101 AND 200
