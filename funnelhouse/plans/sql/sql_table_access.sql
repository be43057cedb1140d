-- The tables that each statement reads.
-- uses: _marked_statements
SELECT request_id, names[1] AS first_table, coalesce(names[1] IN allowed, false) AS first_allowed,
       len(names)::INT AS reference_count,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN names IF NOT list_contains(allowed, name)])), ','), '') AS other_tables
FROM (SELECT request_id,
             ['mart.daily_campaign_kpi', 'mart_daily_insight', 'mart_daily_insight_latest']
                 AS allowed,
             [replace(name, chr(10), '')
              FOR name IN regexp_extract_all(marked, '\nfrom ((\n?[a-z0-9_.])+)', 1)] AS names
      FROM _marked_statements)
