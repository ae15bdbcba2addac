WITH new AS (SELECT * FROM employees_raw QUALIFY count(*) OVER (PARTITION BY employee_id) = 1)
SELECT job_level_name AS from_level, job_level AS to_level, count(*) AS employees,
    100 * employees / sum(employees) OVER (PARTITION BY job_level_name) AS pct_of_from,
    median(new.salary::DOUBLE / old.salary::DOUBLE) FILTER (new.salary > 0 AND old.salary > 0)
        AS median_pay_ratio
FROM new JOIN (${refresh_dashboard_model}) AS old USING (employee_id)
GROUP BY job_level_name, job_level
