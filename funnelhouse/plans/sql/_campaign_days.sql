-- The mart rows that have both a day and a campaign.
-- uses: daily_campaign_kpi
SELECT * FROM daily_campaign_kpi WHERE event_date IS NOT NULL AND campaign_id IS NOT NULL
