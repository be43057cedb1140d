-- Each campaign's users by how often they saw it.
SELECT campaign_id,
       CASE WHEN seen >= 10 THEN '10+' WHEN seen >= 5 THEN '5-9' WHEN seen >= 3 THEN '3-4'
            WHEN seen = 2 THEN '2' ELSE '1' END AS band,
       count(*) AS users, sum(seen)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks,
       count(*) FILTER (clicked > 0) AS clickers, sum(clicked) / sum(seen) AS ctr
FROM (SELECT campaign_id, user_id, count(*) FILTER (event_type = 'impression') AS seen,
             count(*) FILTER (event_type = 'click') AS clicked
      FROM ad_events
      WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL
      GROUP BY ALL)
WHERE seen > 0
GROUP BY ALL
