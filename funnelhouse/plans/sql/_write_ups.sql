-- The write-ups that are not blank, with their trimmed, non-empty `lines`.
SELECT *
FROM (SELECT *,
             [line FOR line IN [regexp_replace(raw, '^[\t\p{Zs}]+|[\t\p{Zs}]+$', '', 'g')
                                FOR raw IN regexp_split_to_array(summary_md,
                                                                 '[\n-\r\x85\p{Zl}\p{Zp}]')]
              IF line <> ''] AS lines
      FROM insight_responses)
WHERE len(lines) > 0
