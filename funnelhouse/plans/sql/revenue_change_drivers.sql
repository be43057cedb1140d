-- The three campaigns that moved each day's revenue most.
-- uses: _campaign_days
WITH changes AS (
    SELECT event_date, campaign_id, coalesce(t.ad_revenue, 0) AS today,
           coalesce(p.ad_revenue, 0) AS yesterday
    FROM _campaign_days t
    FULL JOIN (SELECT * REPLACE (event_date + 1 AS event_date) FROM _campaign_days) p
        USING (event_date, campaign_id)
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date
                           ORDER BY round(abs(today - yesterday), 6) DESC, campaign_id))::INT
           AS place,
       campaign_id, today AS ad_revenue, yesterday AS prev_ad_revenue,
       today - yesterday AS revenue_change
FROM changes
WHERE abs(today - yesterday) >= 0.005
  AND event_date IN (SELECT event_date FROM _campaign_days)
  AND event_date - 1 IN (SELECT event_date FROM _campaign_days)
QUALIFY place <= 3
