WITH found AS (
    SELECT 'nonpositive_salary' AS anomaly, department FROM employees_raw WHERE salary <= 0
    UNION ALL
    SELECT 'age_experience', department FROM employees_raw WHERE age::BIGINT - experience_years < 22
)
SELECT anomaly, department, count(*) AS records,
    row_number() OVER (PARTITION BY anomaly ORDER BY records DESC, department)::INTEGER AS position,
    (SELECT count(*) FROM found AS other WHERE other.anomaly = found.anomaly) AS total_records
FROM found
WHERE department IS NOT NULL
GROUP BY anomaly, department
