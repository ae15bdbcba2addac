WITH counts AS (
    SELECT column_name,
        list_position(
            ['employee_id', 'full_name', 'department', 'job_title', 'hire_date',
             'performance_rating', 'experience_years', 'status', 'work_mode', 'salary', 'year',
             'country', 'city', 'age', 'job_level'],
            column_name
        )::INTEGER AS column_no,
        non_null, (SELECT count(*) FROM employees_raw) - non_null AS missing
    FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM employees_raw)
        ON COLUMNS(*) INTO NAME column_name VALUE non_null
    )
)
SELECT *, 100 * missing / nullif(non_null + missing, 0) AS missing_pct,
    if(missing > 0, row_number() OVER (ORDER BY missing DESC, column_no), NULL)::INTEGER
        AS missing_position
FROM counts
