SELECT 'group' AS scope, department, job_level, count(*) AS salaries,
    median((salary * 100)::BIGINT) / 100 AS median_salary
FROM employees_raw
WHERE salary > 0 AND department IS NOT NULL AND job_level IS NOT NULL
GROUP BY department, job_level
UNION ALL
SELECT 'global', NULL, NULL, count(*), median((salary * 100)::BIGINT) / 100
FROM employees_raw
WHERE salary > 0
