-- Ad events with `day`: their event_date if it is a real date written YYYY-MM-DD.
SELECT *,
       CASE WHEN strftime(TRY_CAST(event_date AS DATE), '%Y-%m-%d') = event_date
                 AND length(event_date) = 10 AND event_date >= '0001'
            THEN TRY_CAST(event_date AS DATE) END AS day
FROM ad_events
