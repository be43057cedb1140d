-- The insight table once every write-up has been merged.
-- uses: latest_insights
SELECT l.event_date, headline, risk_level, summary_md, l.created_at
FROM latest_insights l JOIN insight_responses USING (response_id)
