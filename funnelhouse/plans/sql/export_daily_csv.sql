-- Control totals per feed and day of the rows that an export holds.
-- uses: _dated_ads, _dated_payments
WITH exported AS (
    SELECT 'ad_events' AS feed, day, event_ts, cost AS money, [cost, revenue] AS numbers,
           [event_date, event_type, campaign_id, ad_id, user_id, device_os, country] AS texts
    FROM _dated_ads
    UNION ALL
    SELECT 'payment_events', day, event_ts, amount, [amount],
           [event_date, order_id, user_id, campaign_id, currency, status, fail_reason]
    FROM _dated_payments
)
SELECT feed, strftime(day, '%Y%m%d') AS date_key,
       count(*) AS row_count,
       sum(len([1 FOR text IN texts IF coalesce(text, '') = ''])
           + len(numbers) - list_count(numbers) + (event_ts IS NULL)::INT)::BIGINT AS null_values,
       sum(length(array_to_string(texts, '')))::BIGINT AS text_chars,
       coalesce(sum(money), 0) AS money,
       max(event_ts) AS last_ts
FROM exported
WHERE day IS NOT NULL
GROUP BY feed, day
