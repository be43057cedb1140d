-- Nulls, distinct values, empty texts and the longest text of every raw column.
WITH cells AS (
    SELECT 'ad_events' AS feed, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(cost = 0, 0, cost) AS cost,
                                  if(revenue = 0, 0, revenue) AS revenue) FROM ad_events))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payment_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM payment_events))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT feed, column_name,
       count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (text = '') END AS empty_count,
       CASE WHEN is_text THEN max(length(text))::INT END AS max_length
FROM (SELECT *, column_name NOT IN ('event_ts', 'cost', 'revenue', 'amount') AS is_text FROM cells)
GROUP BY feed, column_name, is_text
