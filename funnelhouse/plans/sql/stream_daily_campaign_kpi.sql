-- The mart once both streams have been read to their end.
-- uses: daily_campaign_kpi
SELECT * FROM daily_campaign_kpi
