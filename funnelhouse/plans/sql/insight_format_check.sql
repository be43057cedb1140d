-- Whether each write-up follows the four-section format.
-- uses: _write_ups
WITH numbered AS (
    SELECT response_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM _write_ups
), placed AS (
    SELECT *,
           max(n) FILTER (line LIKE '#%') OVER (PARTITION BY response_id ORDER BY n) AS heading,
           min(n) FILTER (line LIKE '## 1)%') OVER (PARTITION BY response_id) AS summary,
           min(n) FILTER (line LIKE '## 3)%') OVER (PARTITION BY response_id) AS actions
    FROM numbered
)
SELECT response_id,
       string_agg(regexp_extract(line, '^## ([1-4])\)', 1), '' ORDER BY n) AS section_order,
       (count(*) FILTER (line LIKE '-%' AND heading = summary))::INT AS summary_bullets,
       (count(*) FILTER (line LIKE '-%' AND heading = actions))::INT AS action_bullets,
       section_order = '1234' AND summary_bullets = 3 AND action_bullets = 3 AS well_formed,
       ['LOW', 'MEDIUM', 'HIGH'][max(
           CASE WHEN line LIKE '#%' THEN 1
                WHEN regexp_matches(line, '중단|결제 불가|치명|대규모|심각') THEN 3
                WHEN regexp_matches(lower(line), '급락|장애|오류|폭증|실패율|anomaly|이상') THEN 2
                ELSE 1 END)] AS body_risk_level
FROM placed
GROUP BY response_id
