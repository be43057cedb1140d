-- The converting campaigns that each week gained, kept and lost.
-- uses: _campaign_days
WITH weekly AS (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM _campaign_days),
this_week AS (SELECT week_start, campaign_id FROM weekly WHERE conversions > 0),
last_week AS (SELECT week_start + 7 AS week_start, campaign_id FROM this_week)
SELECT *
FROM (SELECT *, 'kept' AS movement FROM (FROM this_week INTERSECT FROM last_week)
      UNION ALL SELECT *, 'gained' FROM (FROM this_week EXCEPT FROM last_week)
      UNION ALL SELECT *, 'lost' FROM (FROM last_week EXCEPT FROM this_week))
WHERE week_start > (SELECT min(week_start) FROM weekly)
  AND week_start <= (SELECT max(week_start) FROM weekly)
