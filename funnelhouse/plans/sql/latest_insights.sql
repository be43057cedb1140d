-- Each date's current write-up and its history.
-- uses: insight_labels
SELECT *, coalesce(previous_risk_level <> risk_level, false) AS risk_changed
FROM (SELECT event_date, response_id, model, created_at, headline, risk_level,
             count(*) OVER (PARTITION BY event_date) AS versions,
             lag(risk_level) OVER in_order AS previous_risk_level
      FROM insight_labels JOIN insight_responses USING (response_id, event_date)
      WINDOW in_order AS (PARTITION BY event_date ORDER BY created_at NULLS FIRST, response_id)
      QUALIFY row_number() OVER in_order = versions)
