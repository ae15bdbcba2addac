SELECT hire_year, department_name, count(*) AS hires,
    100 * hires / sum(hires) OVER (PARTITION BY hire_year) AS pct_of_year
FROM (${refresh_dashboard_model})
WHERE hire_year IS NOT NULL
GROUP BY hire_year, department_name
