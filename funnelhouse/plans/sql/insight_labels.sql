-- The headline and risk level of every write-up.
-- uses: _write_ups
WITH located AS (
    SELECT *, list_position([starts_with(line, '## 1) 오늘 요약') FOR line IN lines], true) AS n
    FROM _write_ups
)
SELECT response_id, event_date,
       coalesce(left(regexp_replace([line FOR line IN lines[n + 1:n + 7] IF line LIKE '-%'][1],
                                    '^-+[\t\p{Zs}]*', ''), 180), 'Daily KPI Insight') AS headline,
       CASE WHEN regexp_matches(summary_md, '중단|결제 불가|치명|대규모|심각') THEN 'HIGH'
            WHEN regexp_matches(lower(summary_md), '급락|장애|오류|폭증|실패율|anomaly|이상')
            THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM located
