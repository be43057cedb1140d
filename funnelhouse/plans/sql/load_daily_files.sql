-- What the raw tables hold per date after all loads.
-- uses: _loaded_events
SELECT feed, event_date,
       count(*) AS row_count,
       count(DISTINCT user_id) AS user_count,
       coalesce(sum(cost), sum(amount), 0) AS money,
       max(run_id) AS run_id
FROM _loaded_events
GROUP BY feed, event_date
