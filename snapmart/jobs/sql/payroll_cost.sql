SELECT department_name, job_level_name, count(*) AS headcount,
    sum(salary)::DECIMAL(20, 2) AS payroll, avg(salary) AS avg_salary,
    sum(payroll) OVER (PARTITION BY department_name)::DECIMAL(20, 2) AS department_payroll,
    100 * payroll::DOUBLE / nullif(sum(payroll) OVER (), 0) AS pct_of_total
FROM (${refresh_dashboard_model})
GROUP BY department_name, job_level_name
