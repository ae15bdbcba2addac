WITH observed AS (
    SELECT age::BIGINT * 100 AS hundredths, 30 AS bins FROM employees_raw WHERE age IS NOT NULL
)
SELECT * EXCLUDE (q1, q3) FROM (${equal_width_bins})
