-- Every delivered payment line as a typed event.
-- uses: _records
SELECT line_id, file_id, problem,
       fields[list_position(names, 'event_date')] AS event_date,
       fields[list_position(names, 'event_ts')]::TIMESTAMP AS event_ts,
       fields[list_position(names, 'order_id')] AS order_id,
       fields[list_position(names, 'user_id')] AS user_id,
       fields[list_position(names, 'campaign_id')] AS campaign_id,
       fields[list_position(names, 'amount')]::DOUBLE AS amount,
       fields[list_position(names, 'currency')] AS currency,
       fields[list_position(names, 'status')] AS status,
       fields[list_position(names, 'fail_reason')] AS fail_reason
FROM _records
WHERE starts_with(file_name, 'payment_events_')
