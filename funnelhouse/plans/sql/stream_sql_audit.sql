-- Daily counts of the policy's verdicts for each model.
-- uses: sql_policy_audit
SELECT asked_at::DATE AS ask_date, model, coalesce(reason, 'accepted') AS verdict,
       count(*) AS requests,
       count(*) FILTER (accepted AND limit_action = 'added') AS limits_added,
       count(*) FILTER (accepted AND limit_action = 'capped') AS limits_capped
FROM ask_log JOIN sql_policy_audit USING (request_id) LEFT JOIN sql_limit_rewrite USING (request_id)
GROUP BY ALL
