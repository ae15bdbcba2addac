WITH observed AS (
    SELECT job_level AS label, (salary * 100)::BIGINT AS hundredths
    FROM employees_raw
    WHERE salary > 0
)
SELECT job_level, seniority AS position, boxes.* EXCLUDE (label, position)
FROM (${box_plots}) AS boxes JOIN (${job_levels}) ON job_level = label
