WITH departments AS (
    SELECT department_name, count(*) AS headcount, sum((salary * 100)::BIGINT) AS cents
    FROM (${refresh_dashboard_model})
    GROUP BY department_name
)
SELECT department_name, headcount, cents / headcount / 100 AS avg_salary,
    CASE WHEN department_name IS NOT NULL THEN (
        SELECT 1 + count(other.department_name)::INTEGER
        FROM departments AS other
        WHERE other.cents * own.headcount > own.cents * other.headcount
    ) END AS salary_rank
FROM departments AS own
