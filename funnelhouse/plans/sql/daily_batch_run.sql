-- The state of each requested date after the whole batch.
-- uses: _applied_runs, _loaded_events, refresh_reloaded_days, upsert_insights
WITH done AS (
    SELECT run_date, run_id, with_insight,
           (SELECT count(*) FROM _loaded_events WHERE day = run_date AND feed = 'ad_events')
               AS ad_rows,
           (SELECT count(*) FROM _loaded_events WHERE day = run_date AND feed = 'payment_events')
               AS payment_rows,
           count(event_date) AS mart_rows,
           count(event_date) FILTER (campaign_id IS NULL) > 1 AS has_duplicate,
           coalesce(sum(ad_revenue), 0) AS ad_revenue
    FROM _applied_runs LEFT JOIN refresh_reloaded_days ON event_date = run_date
    GROUP BY run_date, run_id, with_insight
)
SELECT run_date, if(run_id IS NULL, 'failed', 'done') AS status,
       run_id, ad_rows, payment_rows, mart_rows,
       CASE WHEN run_id IS NOT NULL
            THEN greatest(0, 100 - if(ad_rows = 0, 40, 0) - if(payment_rows = 0, 40, 0)
                                 - if(mart_rows = 0, 30, 0) - if(has_duplicate, 30, 0))
       END AS score,
       ad_revenue,
       CASE WHEN with_insight AND mart_rows > 0 THEN headline END AS headline,
       CASE WHEN with_insight AND mart_rows > 0 THEN risk_level END AS risk_level
FROM (SELECT DISTINCT run_date FROM load_runs)
LEFT JOIN done USING (run_date)
LEFT JOIN upsert_insights ON event_date = run_date::VARCHAR
