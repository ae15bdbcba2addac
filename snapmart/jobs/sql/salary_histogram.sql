WITH observed AS (
    SELECT (salary * 100)::BIGINT AS hundredths, 50 AS bins FROM employees_raw WHERE salary > 0
)
SELECT * EXCLUDE (q1, q3) FROM (${equal_width_bins})
