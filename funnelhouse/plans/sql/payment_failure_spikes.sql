-- The payment fail rate against the campaign's past week.
-- uses: _campaign_days
SELECT *,
       base_failed / nullif(base_total, 0) AS base_rate,
       payments_failed >= 3 AND base_total > 0
           AND payments_failed * base_total >= 3 * base_failed * payments_total AS alert
FROM (SELECT t.event_date, t.campaign_id, t.payments_total, t.payments_failed,
             t.payments_failed / t.payments_total AS fail_rate,
             coalesce(sum(w.payments_total), 0)::BIGINT AS base_total,
             coalesce(sum(w.payments_failed), 0)::BIGINT AS base_failed
      FROM _campaign_days t
      LEFT JOIN _campaign_days w ON w.campaign_id = t.campaign_id
                                AND w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1
      WHERE t.payments_total > 0
      GROUP BY ALL)
