SELECT hire_year, department_name, count(*) AS hired,
    count(*) FILTER (status_name = 'Terminated') AS terminated,
    100 * terminated / hired AS terminated_pct,
    100 * sum(terminated) OVER cohort / sum(hired) OVER cohort AS cohort_pct
FROM (${refresh_dashboard_model})
WHERE hire_year IS NOT NULL
GROUP BY hire_year, department_name
WINDOW cohort AS (PARTITION BY hire_year)
