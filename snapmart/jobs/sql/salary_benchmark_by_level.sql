SELECT job_level_name, count(*) AS headcount, avg(salary) AS avg_salary, min(salary) AS min_salary,
    quantile_cont(salary::DOUBLE, 0.25) AS q1_salary,
    quantile_cont(salary::DOUBLE, 0.5) AS median_salary,
    quantile_cont(salary::DOUBLE, 0.75) AS q3_salary,
    max(salary) AS max_salary
FROM (${refresh_dashboard_model})
GROUP BY job_level_name
