-- Each day's ranking of campaigns by clicks, with running money.
-- uses: _campaign_days
SELECT event_date, campaign_id, clicks, click_rank,
       lag(click_rank) OVER so_far AS previous_rank, click_share,
       sum(ad_cost) OVER so_far AS running_cost, sum(ad_revenue) OVER so_far AS running_revenue
FROM (SELECT *, (rank() OVER (PARTITION BY event_date ORDER BY clicks DESC))::INT AS click_rank,
             coalesce(clicks / nullif(sum(clicks) OVER (PARTITION BY event_date), 0), 0)
                 AS click_share
      FROM _campaign_days)
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY event_date)
