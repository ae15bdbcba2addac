WITH employees AS (${refresh_dashboard_model}),
years AS (
    SELECT unnest(range(min(hire_year), max(hire_year) + 1))::INTEGER AS hire_year FROM employees
)
SELECT hire_year, count(employee_id) AS hires, sum(hires) OVER by_year::BIGINT AS cumulative_hires,
    100 * (hires - lag(hires) OVER by_year) / nullif(lag(hires) OVER by_year, 0) AS change_pct
FROM years LEFT JOIN employees USING (hire_year)
GROUP BY hire_year
WINDOW by_year AS (ORDER BY hire_year)
