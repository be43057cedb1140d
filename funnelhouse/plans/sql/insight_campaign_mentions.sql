-- The campaigns that write-ups name, checked against the mart.
-- uses: _campaign_days
WITH words AS (
    SELECT response_id, event_date, unnest(regexp_extract_all(summary_md, '[A-Za-z0-9]+')) AS word
    FROM insight_responses
)
SELECT w.event_date, word AS campaign_id, count(*) AS mentions,
       count(DISTINCT response_id) AS responses, k.campaign_id IS NOT NULL AS in_mart,
       ad_revenue, payments_failed
FROM words w
LEFT JOIN _campaign_days k ON k.campaign_id = word AND k.event_date::VARCHAR = w.event_date
WHERE word SIMILAR TO 'C[0-9]{3,}'
GROUP BY ALL
