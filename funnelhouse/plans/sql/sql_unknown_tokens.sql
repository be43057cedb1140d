-- The unknown names in each select list on a serving table.
-- uses: _marked_statements, sql_table_access
WITH lists AS (
    SELECT request_id, first_table,
           regexp_extract(marked, '(?s)\nselect (.*?) \nfrom([^\pL\pN_]|$)', 1) AS select_list
    FROM sql_table_access JOIN _marked_statements USING (request_id)
    WHERE first_allowed
), tokens AS (
    SELECT request_id,
           CASE WHEN select_list LIKE '* %' THEN []
                ELSE regexp_extract_all(
                    regexp_replace(select_list, '\nas \n[a-z0-9_]+([^\pL\pN_]|$)', '\1', 'g'),
                    '[a-z_][a-z0-9_]*') END AS used,
           string_split(
               'sum avg min max count distinct case when then else end '
               || 'select from where between and or order by limit asc desc event_date '
               || CASE WHEN first_table = 'mart.daily_campaign_kpi'
                       THEN 'daily_campaign_kpi campaign_id impressions clicks conversions ctr cvr '
                            || 'ad_cost ad_revenue payments_total payments_success payments_failed '
                            || 'payment_success_rate pay_amount_success'
                       ELSE first_table || ' headline risk_level summary_md created_at' END,
               ' ') AS known,
           list_sort(list_distinct([token FOR token IN used IF NOT list_contains(known, token)]))
               AS others
    FROM lists
)
SELECT request_id, len(others)::INT AS unknown_count,
       coalesce(array_to_string(others[1:10], ','), '') AS unknown_tokens,
       len(others) >= 3 AS rejected
FROM tokens
