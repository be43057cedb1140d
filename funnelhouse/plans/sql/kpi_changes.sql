-- The six percentages that each day's write-up quotes.
-- uses: kpi_comparison
WITH changes AS (
    SELECT event_date,
           [coalesce(printf('%.2f%%', if(hundredths = 0, 0, hundredths / 100)), 'N/A')
            FOR hundredths IN [
                round_even(round((pair[1] - pair[2]) / nullif(pair[2], 0) * 1e10) / 1e6, 0)
                FOR pair IN [[ad_revenue, prev_ad_revenue], [ad_cost, prev_ad_cost],
                             [payments_failed, prev_payments_failed],
                             [payment_success_rate, prev_payment_success_rate],
                             [ad_revenue, week_ad_revenue],
                             [payments_failed, week_payments_failed]]]] AS texts
    FROM kpi_comparison
)
SELECT event_date, texts[1] AS revenue_vs_prev, texts[2] AS cost_vs_prev,
       texts[3] AS failed_vs_prev, texts[4] AS success_rate_vs_prev,
       texts[5] AS revenue_vs_week, texts[6] AS failed_vs_week
FROM changes
