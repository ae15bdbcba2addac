SELECT hire_quarter, count(employee_id) AS hires, 100 * hires / nullif(sum(hires) OVER (), 0) AS pct
FROM (VALUES (1), (2), (3), (4)) AS t(hire_quarter)
LEFT JOIN (${refresh_dashboard_model}) USING (hire_quarter)
GROUP BY hire_quarter
