WITH paid AS (
    SELECT *, (salary * 100)::BIGINT AS cents,
        quantile_cont(cents, [0.25, 0.75]) OVER (PARTITION BY job_level) AS q,
        q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM employees_raw JOIN (${job_levels}) USING (job_level)
    WHERE salary > 0
)
SELECT employee_id, department, job_level, salary, low / 100 AS low_fence, high / 100 AS high_fence
FROM paid
WHERE cents NOT BETWEEN low AND high
