-- The ten campaigns with the best return on ad spend from 15 to 19 February 2026.
-- uses: _campaign_days
SELECT (row_number() OVER (ORDER BY roas DESC NULLS LAST, campaign_id))::INT AS place, *
FROM (SELECT campaign_id, sum(ad_cost) AS ad_cost, sum(ad_revenue) AS ad_revenue,
             sum(ad_revenue) / nullif(sum(ad_cost), 0) AS roas
      FROM _campaign_days
      WHERE event_date BETWEEN DATE '2026-02-15' AND DATE '2026-02-19'
      GROUP BY campaign_id)
QUALIFY place <= 10
