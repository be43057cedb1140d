-- Revenue per conversion against the campaign's past week.
-- uses: _campaign_days
SELECT *,
       base_conversions >= 3 AND base_value > 0 AND value_per_conversion < 0.3 * base_value AS alert
FROM (SELECT t.event_date, t.campaign_id, t.conversions,
             t.ad_revenue / t.conversions AS value_per_conversion,
             coalesce(sum(w.conversions), 0)::BIGINT AS base_conversions,
             sum(w.ad_revenue) / nullif(sum(w.conversions), 0) AS base_value
      FROM _campaign_days t
      LEFT JOIN _campaign_days w ON w.campaign_id = t.campaign_id
                                AND w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1
      WHERE t.conversions > 0
      GROUP BY ALL)
