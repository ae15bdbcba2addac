-- A value is wrapped in a list, so that null counts as one more distinct value.
SELECT employee_id, count(*) AS records, count(DISTINCT employees_raw) AS versions,
    nullif(concat_ws(',',
        if(count(DISTINCT [full_name]) > 1, 'full_name', NULL),
        if(count(DISTINCT [department]) > 1, 'department', NULL),
        if(count(DISTINCT [job_title]) > 1, 'job_title', NULL),
        if(count(DISTINCT [hire_date]) > 1, 'hire_date', NULL),
        if(count(DISTINCT [performance_rating]) > 1, 'performance_rating', NULL),
        if(count(DISTINCT [experience_years]) > 1, 'experience_years', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [work_mode]) > 1, 'work_mode', NULL),
        if(count(DISTINCT [salary]) > 1, 'salary', NULL),
        if(count(DISTINCT [year]) > 1, 'year', NULL),
        if(count(DISTINCT [country]) > 1, 'country', NULL),
        if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [age]) > 1, 'age', NULL),
        if(count(DISTINCT [job_level]) > 1, 'job_level', NULL)
    ), '') AS conflicting_fields
FROM employees_raw
WHERE employee_id IS NOT NULL
GROUP BY employee_id
HAVING records > 1
