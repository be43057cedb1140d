-- Weekly cohorts of newly reached users, followed week by week.
-- uses: _dated_ads, _dated_payments
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week FROM _dated_ads
          WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id)
), weeks AS (
    SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_no, cohort_users,
           count(DISTINCT user_id) FILTER (NOT paid) AS active_users,
           active_users / cohort_users AS retention,
           count(DISTINCT user_id) FILTER (paid) AS payers,
           coalesce(sum(amount), 0) AS paid_amount
    FROM (SELECT user_id, day, false AS paid, NULL AS amount FROM _dated_ads
          UNION ALL
          SELECT user_id, day, true, amount FROM _dated_payments WHERE status = 'success')
    JOIN members USING (user_id)
    WHERE day >= cohort_week
    GROUP BY cohort_week, week_no, cohort_users
)
SELECT *, sum(paid_amount) OVER (PARTITION BY cohort_week ORDER BY week_no) / cohort_users
              AS value_per_user
FROM weeks
