-- Every delivered ad line as a typed event.
-- uses: _records
SELECT line_id, file_id, problem,
       fields[list_position(names, 'event_date')] AS event_date,
       fields[list_position(names, 'event_ts')]::TIMESTAMP AS event_ts,
       fields[list_position(names, 'event_type')] AS event_type,
       fields[list_position(names, 'campaign_id')] AS campaign_id,
       fields[list_position(names, 'ad_id')] AS ad_id,
       fields[list_position(names, 'user_id')] AS user_id,
       fields[list_position(names, 'device_os')] AS device_os,
       fields[list_position(names, 'country')] AS country,
       fields[list_position(names, 'cost')]::DOUBLE AS cost,
       fields[list_position(names, 'revenue')]::DOUBLE AS revenue
FROM _records
WHERE starts_with(file_name, 'ad_events_')
