SELECT department_name, count(*) AS headcount, 100 * headcount / sum(headcount) OVER () AS pct
FROM (${refresh_dashboard_model})
GROUP BY department_name
