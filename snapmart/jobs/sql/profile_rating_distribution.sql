WITH shares AS (
    SELECT performance_rating, (5 - rating_score)::INTEGER AS position, records,
        sum(records) OVER () AS base
    FROM (${rating_scores})
    LEFT JOIN (SELECT performance_rating, count(*) AS records FROM employees_raw GROUP BY ALL)
        USING (performance_rating)
)
SELECT * FROM (${percent_half_even})
