SELECT department, status, count(*) AS headcount,
    coalesce(sum(salary) FILTER (salary > 0), 0)::DECIMAL(20, 2) AS payroll
FROM (${merge_employee_changes})
GROUP BY department, status
