-- Each landing file with the lower-cased column names of its header, and whether they suffice.
SELECT *,
       [trim(name, '"') FOR name IN string_split(lower(header_line), ',')] AS names,
       list_has_all(names, ['event_date', 'event_ts', 'campaign_id', 'user_id'] ||
           CASE WHEN starts_with(file_name, 'ad_events_')
                THEN ['event_type', 'ad_id', 'device_os', 'country', 'cost', 'revenue']
                ELSE ['order_id', 'amount', 'currency', 'status', 'fail_reason'] END) AS complete
FROM landing_files
