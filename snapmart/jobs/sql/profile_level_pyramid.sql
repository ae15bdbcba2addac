WITH shares AS (
    SELECT job_level, 5 - seniority AS position, records,
        (SELECT count(*) FROM employees_raw) AS base
    FROM (${job_levels})
    LEFT JOIN (SELECT job_level, count(*) AS records FROM employees_raw GROUP BY ALL)
        USING (job_level)
)
SELECT * FROM (${percent_half_even})
