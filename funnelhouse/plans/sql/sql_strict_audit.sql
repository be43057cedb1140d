-- What the accepted statements hide from the basic policy.
-- uses: sql_policy_audit
SELECT request_id, model, strict_reason IS NULL AS strict_accepted, strict_reason
FROM (SELECT request_id, model,
             CASE WHEN contains(normalized, '--') OR contains(normalized, '/*') THEN 'comment'
                  WHEN regexp_matches(normalized,
                                      '[^\pL\pN_]from [a-z0-9_.]+( (as )?[a-z0-9_]+)? ?,')
                  THEN 'comma_join'
                  WHEN other_tables <> '' THEN 'table_not_allowed' END AS strict_reason
      FROM sql_policy_audit
      JOIN sql_extract_statement USING (request_id)
      JOIN sql_table_access USING (request_id)
      JOIN ask_log USING (request_id)
      WHERE accepted)
