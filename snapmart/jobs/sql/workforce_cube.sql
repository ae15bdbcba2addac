SELECT grouping(department_name, job_level_name, country, hire_year)::INTEGER AS rollup_mask,
    department_name, job_level_name, country, hire_year, count(*) AS headcount,
    sum(salary)::DECIMAL(20, 2) AS payroll, avg(salary) AS avg_salary,
    avg(tenure_years) AS avg_tenure
FROM (${refresh_dashboard_model})
GROUP BY CUBE (department_name, job_level_name, country, hire_year)
HAVING count(*) > 0
